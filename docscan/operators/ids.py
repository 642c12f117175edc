"""Gap-free numbering of a large table by a unique key, without a single-partition window.

A global ``row_number()`` pulls every row into one task, and ``monotonically_increasing_id``
alone leaves gaps. Instead the keys are range-partitioned once and sorted within each
partition, and that layout is fixed by a checkpoint in the shared folder (so recomputing a lost
partition cannot move a key to another range). Each partition is then counted (one row per
partition reaches the driver), and a row's id is its partition's offset plus its position in
the partition, read from ``monotonically_increasing_id()``. Numbering is map-only.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.session import shared_dir

# monotonically_increasing_id() puts the partition index above this many low bits.
_ROW_BITS = 33


def assign_ids(keys: DataFrame, key: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` = number of rows with a smaller ``key`` (0, 1, 2, ...). ``key`` must be unique and non-null.

    ``partitions`` (default: the session's shuffle partitions) is the number of key ranges.
    """
    spark = keys.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(parts, key).sortWithinPartitions(key).checkpoint(eager=True)
    part = F.spark_partition_id()
    counts = {r["p"]: r["count"] for r in ranged.groupBy(part.alias("p")).count().collect()}
    if not counts:
        return ranged.withColumn(id_col, F.lit(None).cast("long"))
    offsets = F.lit([0, *accumulate(counts.get(p, 0) for p in range(max(counts)))]).cast("array<long>")
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _ROW_BITS)
    return ranged.withColumn(id_col, (F.get(offsets, part) + position).cast("long"))
