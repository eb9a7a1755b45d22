"""Client sessions kept up to date over an access log that arrives as a stream.

Lines can be days late, and any of them can extend a session, join two or open
one.  The stream therefore keeps slots, not sessions: per client and half hour the
first and last request and their number.  A late line changes one slot, whatever
session it falls into, and state stays small for a busy client.  Sessions are put
together from the slots when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.plans.logs import INACTIVITY_S, activity_slots, sessions_of_slots
from linetally.streaming.sinks import read_latest

SLOT_SCHEMA = "client string, slot bigint, first bigint, last bigint, n bigint"


def session_slot_updates(lines: DataFrame, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``client, slot, first, last, n``, for update-mode output.  No slot is ever
    closed, so no line is too late."""
    return activity_slots(lines, inactivity_s)


def read_sessions(spark: SparkSession, sink: str, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``client, session_start, requests, duration_s``: the sessions as they stand
    after what the stream has published to ``sink`` so far."""
    slots = read_latest(spark, sink, SLOT_SCHEMA, ["client", "slot"], ["first", "last", "n"])
    return sessions_of_slots(slots, inactivity_s)
