"""Name each purchase as it arrives, from a static customer lookup.

Each micro-batch of purchase lines is parsed; unreadable lines go to a
quarantine folder and readable ones are joined with the lookup (broadcast
when its measured size allows) and written to the named-purchase folder.
Both writes are per batch id, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.joins import size_checked_broadcast
from linetally.sources import tsv
from linetally.streaming.sinks import batch_folder

NAMED_SCHEMA = "line_id bigint, id bigint, name string, amount double"
REJECT_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string"


def start_purchase_lookup(
    purchases: DataFrame,
    lookup: DataFrame,
    named_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    *,
    default: str = "NotName",
    available_now: bool = False,
) -> StreamingQuery:
    """Stream ``purchases`` lines into named rows and quarantined lines."""
    lookup = size_checked_broadcast(lookup.select("id", "name"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = tsv.purchase_records(batch).persist()
        records.filter(~F.col("valid")).select(
            "line_id", "file_name", "line_no", "value"
        ).write.mode("overwrite").parquet(batch_folder(quarantine_sink, batch_id))
        named = records.filter("valid").join(lookup, "id", "left").select(
            "line_id", "id", F.coalesce("name", F.lit(default)).alias("name"), "amount"
        )
        named.write.mode("overwrite").parquet(batch_folder(named_sink, batch_id))
        records.unpersist()

    writer = purchases.writeStream.foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
