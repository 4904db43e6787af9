"""Frequent sequences of events that happen at most once per entity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.workspace import saved


def frequent_sequences(events: DataFrame, share: float) -> DataFrame:
    """``sequence, followers, confidence, marked`` of all sequences that enough entities follow.

    ``events`` has one row per entity: ``events``, an array of ``(at, item, mark)`` with each item once.
    An entity follows a sequence if its items came one after the other, never at once; others may lie
    between.  Enough means ``share`` of all rows.  ``confidence`` compares the followers with those of
    the sequence without its last item, or with all rows; ``marked`` counts followers whose last event
    has ``mark``.

    Every round makes all sequences one item longer.  A row carries only the events after the
    sequence it follows, so no entity is joined with its events again, and a sequence that too few
    follow is never continued.
    """
    total = events.count()
    following = events.select(F.array().cast("array<string>").alias("sequence"), F.lit(total).alias("before"), F.col("events").alias("later"))
    levels: list[DataFrame] = []
    while True:
        longer = following.select("sequence", "before", "later", F.explode("later").alias("event")).select(
            F.concat("sequence", F.array("event.item")).alias("sequence"), "before", F.col("event.mark").alias("mark"),
            F.filter("later", lambda e: e["at"] > F.col("event.at")).alias("later"),
        )
        counted = longer.groupBy("sequence").agg(
            F.count("*").alias("followers"), F.first("before").alias("before"), F.count_if("mark").alias("marked")
        )
        levels.append(saved(counted.where(F.col("followers") / total >= share)))
        if levels[-1].isEmpty():
            break
        kept = levels[-1].select("sequence", F.col("followers").alias("before"))
        following = saved(longer.where(F.size("later") > 0).drop("before").join(kept, "sequence").select("sequence", "before", "later"))
    found = reduce(DataFrame.union, levels)
    return found.select("sequence", "followers", (F.col("followers") / F.col("before")).alias("confidence"), "marked")
