"""Order documents so that every prefix holds the sources in their target weights."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import saved

#: Documents in a block, the unit that is scheduled.
BLOCK_DOCS = 64
#: The stream of all sources without a weight.
OTHERS = -1
BLOCKS_PER_BATCH = 100_000


def source_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """(source, weight) with weights in proportion to each source's count to the ``power``; null is a source too."""
    counts = docs.groupBy(F.col(source).cast("string").alias("source")).count()
    return counts.select("source", F.pow(F.col("count").cast("double"), F.lit(power)).alias("weight"))


def flattened_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """:func:`source_weights` as a dictionary, for sources that fit in memory."""
    return {r["source"]: r["weight"] for r in source_weights(docs, source, power).collect()}


def block_order(weights: np.ndarray, sizes: np.ndarray, block_docs: int = BLOCK_DOCS) -> Iterator[tuple[int, int]]:
    """(stream, block) of all blocks of streams with these weights and numbers of documents, in mixed order.

    In the ideal mixture all streams flow at once, each in proportion to its
    weight, until it runs out.  A block may come once the ideal has begun it, and
    of those the one that the ideal ends first comes next (worst-case fair
    weighted fair queueing).  So a stream is never more than a block from the
    ideal, however many streams and blocks there are.
    """
    # The ideal's clock: a stream of weight w has let w * t documents pass at time t.
    ends = sizes / weights
    by_end = np.argsort(ends, kind="stable")
    stops, flow = ends[by_end], np.cumsum(weights[by_end][::-1])[::-1]
    passed = np.cumsum(np.diff(stops, prepend=0.0) * flow)
    first_due = np.minimum(sizes, block_docs) / weights
    first = np.argsort(first_due, kind="stable")
    begun: list[tuple[float, int, int]] = []
    later: list[tuple[float, int, int]] = []
    done = at = stage = 0
    while at < len(first) or begun or later:
        while stage < len(stops) - 1 and passed[stage] <= done:
            stage += 1
        clock = (stops[stage] - (passed[stage] - done) / flow[stage]) * (1 + 1e-9)
        while later and (later[0][0] <= clock or not begun and at == len(first)):
            _, i, k = heapq.heappop(later)
            heapq.heappush(begun, (min((k + 1) * block_docs, sizes[i]) / weights[i], i, k))
        if at < len(first) and not (begun and begun[0][0] < first_due[first[at]]):
            i, k, at = int(first[at]), 0, at + 1
        else:
            _, i, k = heapq.heappop(begun)
        yield i, k
        rest = int(sizes[i]) - k * block_docs
        done += min(block_docs, rest)
        if rest > block_docs:
            heapq.heappush(later, ((k + 1) * block_docs / weights[i], i, k + 1))


def _schedule(streams: DataFrame, block_docs: int) -> DataFrame:
    """(_stream, _block, mix_slot) for ``streams`` of (_stream, _weight, _n).

    One task merges the streams, in memory for a few numbers a stream; no document passes through it.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"_stream": [], "_weight": [], "_n": []}), *batches]).sort_values("_stream")
        names, slot, part = rows["_stream"].to_numpy(np.int64), 0, []

        def batch() -> pd.DataFrame:
            i, k = np.array(part, np.int64).reshape(-1, 2).T
            return pd.DataFrame({"_stream": names[i], "_block": k, "mix_slot": np.arange(slot, slot + len(part))})

        for each in block_order(rows["_weight"].to_numpy(float), rows["_n"].to_numpy(np.int64), block_docs):
            part.append(each)
            if len(part) == BLOCKS_PER_BATCH:
                yield batch()
                slot, part = slot + len(part), []
        yield batch()

    return streams.select("_stream", "_weight", "_n").repartition(1).mapInPandas(
        merge, "_stream bigint, _block bigint, mix_slot bigint")


def mix_sources(docs: DataFrame, weights: DataFrame | dict[str | None, float], source: str = "source", key: str = "doc_id",
                block_docs: int = BLOCK_DOCS, other_weight: float | None = None) -> DataFrame:
    """``docs`` with their place in the mixture: (mix_slot, mix_offset), to be sorted by.

    Every document is kept.  ``weights`` has a row (source, weight) for each
    source, as many as there are.  A source's documents go into blocks of
    ``block_docs`` in the order of their key's hash, and the blocks into slots by
    :func:`block_order`.  After a source has run out, the others keep their
    proportions.  Of a source's repeated weights the largest counts.  Sources without a weight share ``other_weight``; by default
    that of the lightest source.  Weights must be positive.
    """
    spark = docs.sparkSession
    if isinstance(weights, dict):
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    # Small copies are sent to the documents, larger ones joined: Spark decides by their size.
    streams = saved(weights.orderBy("source").select(F.col("source").alias("_name"), F.col("weight").cast("double").alias("_weight"),
                                                     F.monotonically_increasing_id().alias("_stream")))
    valid = F.coalesce((F.col("_weight") > 0) & (F.col("_weight") < float("inf")), F.lit(False))
    lightest, all_valid = streams.agg(F.min("_weight"), F.min(valid)).first()
    if all_valid is False or other_weight is not None and not other_weight > 0:
        raise ValueError("weights must be positive")
    docs = docs.drop("mix_slot", "mix_offset")
    named = docs.join(streams.drop("_weight"), F.col(source).cast("string").eqNullSafe(F.col("_name")), "left").drop("_name")
    # Sorted partitions number their own rows; a row's number in its stream follows from the partitions before.
    spread = named.withColumns({"_stream": F.coalesce("_stream", F.lit(OTHERS)), "_hash": F.xxhash64(key),
                                "_tie": F.monotonically_increasing_id()})
    ordered = saved(
        spread.repartitionByRange("_stream", "_hash", "_tie").sortWithinPartitions("_stream", "_hash", "_tie")
        .drop("_hash", "_tie").withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33).alias("_task")
    # One row for each task and stream that meet: at most their sum.
    runs = ordered.groupBy("_stream", task).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy("_stream").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = saved(runs.select("_stream", "_task", "_n", (before - F.col("_first")).alias("_shift")))
    sizes = runs.groupBy("_stream").agg(F.sum("_n").alias("_n")).join(streams.drop("_name"), "_stream", "left")
    schedule = saved(_schedule(sizes.fillna({"_weight": float(other_weight or lightest or 1.0)}), block_docs))
    ranked = ordered.withColumn("_task", task).join(runs.drop("_n"), ["_stream", "_task"])
    ranked = ranked.withColumn("_rank", F.col("_at") + F.col("_shift")).withColumn("_block", F.floor(F.col("_rank") / block_docs))
    return ranked.join(schedule, ["_stream", "_block"]).select(
        *docs.columns, "mix_slot", (F.col("_rank") % block_docs).cast("int").alias("mix_offset"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents sorted by their place in the mixture, without it."""
    return mixed.orderBy("mix_slot", "mix_offset").drop("mix_slot", "mix_offset")
