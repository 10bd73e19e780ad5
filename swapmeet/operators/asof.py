"""As-of join: look up the value in effect at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swapmeet.functions.columns import union_by_name
from swapmeet.operators.scans import previous_non_null, scan


def asof_join(
    events: DataFrame, key: str, time: str, event_id: str, **timelines: DataFrame
) -> DataFrame:
    """Add a column per timeline with its latest `value` at or before each event, or null if none.

    Each timeline has the columns `key`, `time` and `value`, with one row per key and time; a null
    time means an unbounded start. Events and timelines are unioned and sorted in a single shuffle,
    which avoids joining each event to its key's full history and partitions hot keys by time.
    """
    changes = [
        timeline.select(
            key, time, col("value").alias(name), lit(False).alias("_is_event")
        )
        for name, timeline in timelines.items()
    ]
    combined = union_by_name([events.withColumn("_is_event", lit(True)), *changes])
    forward_fills = {name: previous_non_null(name) for name in timelines}
    filled = scan(combined, [key], [time, "_is_event", event_id], **forward_fills)
    return filled.filter("_is_event").drop("_is_event")
