"""Comparison of all rows of a group with each other, when a group may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read


def meet_in_cells(rows: DataFrame, group: list[str], key: str, weight: Column, most: int) -> DataFrame:
    """``rows`` with columns ``side``, ``low`` and ``high``, so that any two rows of a group share a cell.

    A group is cut into parts that weigh about ``most`` each, by the hash of ``key``. The cell (low, high)
    of a group holds two of its parts, and ``side`` is the part that a row is in. Rows of one part meet
    in the cell where ``low`` equals ``high``. A group that isn't heavier than ``most`` is one such cell.
    """
    heavy = rows.groupBy(*group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("sides")).where("sides > 1")
    # Stored, so that the planner knows how few they are.
    sides = F.coalesce("sides", F.lit(1))
    cut = rows.join(write_and_read(heavy, "heavy-groups"), group, "left").withColumn("side", F.pmod(F.xxhash64(key), sides).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1))).drop("sides")
    return met.select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")).drop("other")
