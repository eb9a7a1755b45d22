"""Purchases named from customer lines when both arrive as streams.

One query reads both, so its checkpoint always covers the same part of each.  Every
micro-batch stores its new names and purchases, and publishes a row for each
purchase whose name is new or has changed: those that arrived now, and earlier ones
of the customers that this batch names anew.  The latest row of a purchase counts.

All folders are written per batch.  A batch that is replayed after a failure reads
only what earlier batches left and writes the same again, so nothing is lost or
doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.joins import kept, lookup_join
from linetally.operators.keyed import union_tagged
from linetally.session import scratch_folder
from linetally.sources import tsv
from linetally.streaming.lookup import NAMED_SCHEMA
from linetally.streaming.sinks import batch_folder, read_appended, read_latest

_NAMES_SCHEMA = "id bigint, file_name string, line_no bigint, line_id bigint, name string"
_PURCHASES_SCHEMA = "line_id bigint, id bigint, amount double"
_PLACE = ["file_name", "line_no", "line_id"]


def _latest_names(names: DataFrame) -> DataFrame:
    latest = names.groupBy("id").agg(F.max(F.struct(*_PLACE, "name")).alias("latest"))
    return latest.select("id", "latest.*")


def start_purchase_naming(
    customers: DataFrame,
    purchases: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    default: str = "NotName",
    available_now: bool = False,
) -> StreamingQuery:
    """Stream customer and purchase lines into named purchases under ``sink``, to be
    read by :func:`read_named_purchases`.  Lines that can't be read are left out."""
    names_folder, purchases_folder, named_folder = (f"{sink}/{part}" for part in ("names", "purchases", "named"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        said = tsv.customer_records(batch.where(F.col("tag") == "customer")).where("valid").select("id", *_PLACE, "name")
        bought = tsv.purchase_records(batch.where(F.col("tag") == "purchase")).where("valid").select("line_id", "id", "amount")
        _latest_names(said).write.mode("overwrite").parquet(batch_folder(names_folder, batch_id))
        bought.write.mode("overwrite").parquet(batch_folder(purchases_folder, batch_id))
        batch.unpersist()

        new_names = spark.read.parquet(batch_folder(names_folder, batch_id))
        new_purchases = spark.read.parquet(batch_folder(purchases_folder, batch_id))
        old_names = read_appended(spark, names_folder, _NAMES_SCHEMA, before=batch_id)
        old_purchases = read_appended(spark, purchases_folder, _PURCHASES_SCHEMA, before=batch_id)
        with scratch_folder(spark, "purchase-naming") as scratch:
            renamed = lookup_join(old_purchases, new_names.select("id"), "id", "left_semi", folder=scratch)
            affected = kept(new_purchases.unionByName(renamed), scratch)
            # Only the names of these customers are put in order, not all that were ever said.
            said = lookup_join(new_names.unionByName(old_names), affected.select("id").distinct(), "id", "left_semi", folder=scratch)
            named = lookup_join(affected, _latest_names(said).select("id", "name"), "id", folder=scratch).select(
                "line_id", "id", F.coalesce("name", F.lit(default)).alias("name"), "amount"
            )
            named.write.mode("overwrite").parquet(batch_folder(named_folder, batch_id))

    lines = union_tagged({"customer": customers, "purchase": purchases})
    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_named_purchases(spark: SparkSession, sink: str) -> DataFrame:
    """``line_id, id, name, amount``: every purchase that has arrived, with the
    customer's name as far as it is known by now."""
    return read_latest(spark, f"{sink}/named", NAMED_SCHEMA, ["line_id"], ["id", "name", "amount"])
