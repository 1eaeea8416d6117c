"""Broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a code-keyed side table (seasonality factors, idf, a campaign scope)
# may hold and still be broadcast; the same default as RunConfig.broadcast_row_limit.
SIDE_TABLE_ROW_LIMIT = 2_000_000


# Bytes of a table's files for each shuffle partition, and bytes that adaptive execution puts into one.
FILE_BYTES_PER_PARTITION = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20


def partition_by_size(table: DataFrame) -> None:
    """Let the session's shuffles have more partitions for a large ``table``, so that tasks stay the same size.

    Adaptive execution joins small partitions but doesn't split large ones, so
    it starts with as many as the table needs.  A size that the session has
    for joined partitions stays.
    """
    conf = table.sparkSession.conf
    start, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    now = int(conf.get(start, None) or conf.get("spark.sql.shuffle.partitions"))
    needed = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) // FILE_BYTES_PER_PARTITION
    if needed > now:
        conf.set(start, str(needed))
    if conf.get(size, None) is None:
        conf.set(size, str(SHUFFLE_BYTES_PER_TASK))


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.count() <= limit


def broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Hint a broadcast when the side is proven small; otherwise leave the join to the planner.

    Beyond the limit the join stays a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast on a side whose size was checked earlier."""
    return F.broadcast(df) if small else df


def broadcast_parts(df: DataFrame, key: str, rows: int, limit: int) -> list[DataFrame]:
    """``df``, of ``rows`` rows at most, as broadcast parts of about ``limit`` rows each.

    All rows of one ``key`` are in the same part.  So a join with each part in
    turn finds everything a key has, and its plan has one shape at every size.
    """
    parts = max(1, -(-rows // limit))
    if parts == 1:
        return [F.broadcast(df)]
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return [F.broadcast(df.where(part == i)) for i in range(parts)]
