"""How many messages carry each tag in the last 24 hours, hour by hour, from the live topic.

A window lasts a day and one starts at every full hour.  Messages count in the windows of their own
time, however late they come within ``LATENESS``, and equal values once in each window, so that a
producer's retries change nothing.

The windows that start on one day are kept together: for each value, the stream's state holds one bit
for each of them, set once the value has counted there.  A message thus takes two small entries in
the state and not one in each of its 24 windows.

Each topic partition keeps its own clock, and a day's windows close when the slowest of them has passed
the last.  A partition that is read later than the others therefore loses no message.  Closed windows
leave the stream's state; their counts stay in the sink.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from asklens.functions.text import normalize_tag
from asklens.sources.feed import stream_records
from asklens.streaming.live import LIVE_TAG_TRIGGER
from asklens.streaming.sinks import AddingSink, start_upserts

WINDOW, HOURS = "24 hours", 24
#: Messages up to six hours late count.  Spark also drops those exactly as late as it is told, hence the second.
LATENESS = "6 hours 1 second"
KEY = ["window_start", "tag"]
#: Parts of a day's values, each one entry of the stream's state.
PARTS = 8
DIGEST_BYTES = 32
#: For each hour since a day's start, the windows starting on that day that hold it, as bits.
HOLDING = [sum(1 << w for w in range(HOURS) if w <= hour < w + HOURS) for hour in range(2 * HOURS - 1)]


def _newly_counted(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """``(day, tag, windows, messages)``: how many values now count in which of the day's windows for the first time."""
    if state.hasTimedOut:
        state.remove()
        return
    digests, bits = state.get if state.exists else (b"", b"")
    counted = dict(zip((bytes(digests[i:i + DIGEST_BYTES]) for i in range(0, len(digests), DIGEST_BYTES)),
                       array("i", bytes(bits))))
    added: Counter = Counter()
    for rows in batches:
        for digest, hour, tags in zip(rows["digest"], rows["hour"], rows["tags"]):
            before = counted.get(digest, 0)
            new = HOLDING[hour] & ~before
            if new:
                counted[digest] = before | new
                added.update((tag, new) for tag in tags)
    state.update((b"".join(counted), array("i", counted.values()).tobytes()))
    state.setTimeoutTimestamp((int(key[0]) * HOURS + len(HOLDING)) * 3_600_000)
    yield pd.DataFrame([(key[0], tag, windows, n) for (tag, windows), n in added.items()],
                       columns=["day", "tag", "windows", "messages"])


def tag_windows(partitions: list[DataFrame]) -> DataFrame:
    """``(window_start, tag, messages)`` to add to the counts so far, from one message stream for each topic partition.

    Tags are normalised; null and the empty string are tags too.  A tag repeated in one message counts once.
    """
    clocked = reduce(DataFrame.unionByName, [p.withWatermark("msg_ts", LATENESS) for p in partitions])
    digested = clocked.withColumn("digest", F.unhex(F.sha2("value", 256)))
    tagged = stream_records(digested, keep=("msg_ts", "digest")).select(
        "msg_ts", "digest", F.array_distinct(F.transform("tags", normalize_tag)).alias("tags")).where(F.size("tags") > 0)
    # A message lies in windows that start on its own day and on the day before.
    hours = F.floor(F.unix_seconds("msg_ts") / 3600)
    day = F.floor(hours / HOURS)
    by_day = (tagged.select("*", F.pmod(F.hash("digest"), F.lit(PARTS)).alias("part"),
                             F.explode(F.array(day, day - 1)).alias("day"))
              .withColumn("hour", (hours - F.col("day") * HOURS).cast("int")).where(F.col("hour") < len(HOLDING)))
    new = (by_day.groupBy("day", "part").applyInPandasWithState(
        _newly_counted, "day bigint, tag string, windows int, messages bigint", "digests binary, bits binary",
        "update", GroupStateTimeout.EventTimeTimeout))
    starts = F.filter(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda w: F.getbit("windows", w) == 1)
    return new.select("day", "tag", "messages", F.explode(starts).alias("hour")).select(
        F.timestamp_seconds((F.col("day") * HOURS + F.col("hour")) * 3600).alias("window_start"), "tag", "messages")


def start_tag_windows(windows: DataFrame, sink_dir: str, checkpoint: str, trigger: dict | None = None,
                      name: str = "tag_windows") -> StreamingQuery:
    """Upsert the changed windows of each tag at each trigger, every five seconds unless told otherwise."""
    return start_upserts(windows, AddingSink(sink_dir, KEY), checkpoint, "update", trigger or LIVE_TAG_TRIGGER, name)


def with_previous_day(windows: DataFrame) -> DataFrame:
    """Stored windows with ``previous``: the tag's messages in the window a day earlier, 0 if there are none."""
    own = windows.select(*KEY, "messages", F.lit(0).cast("bigint").alias("previous"))
    later = windows.select((F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_start"), "tag",
                           F.lit(0).cast("bigint").alias("messages"), F.col("messages").alias("previous"))
    return (own.unionByName(later).groupBy(*KEY).agg(F.sum("messages").alias("messages"), F.sum("previous").alias("previous"))
            .where(F.col("messages") > 0))
