"""Spot checks and profiles of score sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.sizing import SIDE_TABLE_ROW_LIMIT, broadcast_if_small


def sample_members(df: DataFrame, members: DataFrame, column: str = "member",
                   limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Rows of the chosen members; their number is in ``column``, as a number or as text."""
    chosen = members.select(F.col("member").cast(df.schema[column].dataType).alias(column)).distinct()
    return df.join(broadcast_if_small(chosen, limit), column, "left_semi")


def inspect_scores(scores: DataFrame, member: int, n: int = 20) -> DataFrame:
    """One shopper's best scores, best first, numbered from 1."""
    mine = scores.where(F.col("member") == F.lit(member))
    w = Window.partitionBy("member").orderBy(F.col("score").desc(), F.col("subcat").asc())
    ranked = mine.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
    return ranked.select("pos", "member", "card", "created", "subcat", "score")


def score_mean(sets: dict[str, DataFrame]) -> DataFrame:
    """Row count and mean score of each named score set."""
    out = None
    for name, df in sets.items():
        part = df.agg(F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean")).select(
            F.lit(name).alias("score_set"), "n_scores", "mean"
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_score_quartiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a bounded quantile sketch: rank error at most n / accuracy."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return scores.agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q")).select(
        "n_scores", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def value_at(values: DataFrame, position: int, accuracy: int = 10_000) -> float:
    """The value at ``position``, counted from 0, of the column ``v`` in ascending order.

    Each pass takes two estimated quantiles around the position, counts exactly
    how many values lie below, at, between and above them, and goes on with the
    values of the one range that holds the position.  So nothing is sorted or
    shuffled, however many values there are, and each pass leaves a small part.
    """
    v = F.col("v")
    while True:
        n = values.count()
        ends = [max(0.0, (position - 2 * n / accuracy) / n), min(1.0, (position + 1 + 2 * n / accuracy) / n)]
        low, high = values.agg(F.percentile_approx("v", ends, accuracy)).first()[0]
        at = values.agg(F.count_if(v < low), F.count_if(v == low), F.count_if((v > low) & (v < high)),
                        F.count_if((v == high) & (v > low))).first()
        ranges = [v < low, None, (v > low) & (v < high), None, v > high]
        for held, chosen, value in zip([*at, n], ranges, [None, low, None, high, None]):
            if position < held:
                break
            position -= held
        if value is not None:
            return value
        values = values.where(chosen)


def values_at(values: DataFrame, positions: Sequence[int], n: int, keep: Callable[[DataFrame], DataFrame],
              accuracy: int = 10_000) -> list[float]:
    """The values at several ``positions``, counted from 0, of the ``n`` values of the column ``v`` in ascending order.

    All positions share three passes over the values: one estimates a narrow
    range around each, one counts what lies below the ranges, and one writes
    what lies in them with ``keep``.  The rest is found in that small copy.
    """
    if n <= accuracy:
        ordered = sorted(r["v"] for r in values.collect())
        return [ordered[at] for at in positions]
    v = F.col("v")
    ends = [min(1.0, max(0.0, (at + side) / n + side * 2 / accuracy)) for at in positions for side in (-1, 1)]
    found = values.agg(F.percentile_approx("v", ends, accuracy)).first()[0]
    ranges = [*zip(found[::2], found[1::2])]
    counts = values.agg(*[F.count_if(c) for low, high in ranges for c in (v < low, v <= low, v <= high)]).first()
    near = keep(values.where(reduce(Column.__or__, [(v > low) & (v <= high) for low, high in ranges])))
    out = []
    for at, (low, high), below, first, last in zip(positions, ranges, counts[::3], counts[1::3], counts[2::3]):
        if below <= at < first:
            out.append(low)
        elif first <= at < last:
            out.append(value_at(near.where((v > low) & (v <= high)), at - first))
        else:  # the estimate was worse than promised
            out.append(value_at(values, at))
    return out


def exact_score_distribution(scores: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Extremes, exact interpolated quartiles and median, and population variance.

    Percentiles interpolate between order statistics at position q * (n - 1).
    ``scores`` is read four times, so it should be a written copy; ``keep``
    writes the few values around the quartiles.
    """
    v = scores.where(F.col("score").isNotNull()).select(F.col("score").alias("v"))
    n, least, most, variance = v.agg(F.count(F.lit(1)), F.min("v"), F.max("v"), F.var_pop("v")).first()
    quartiles = (None,) * 3
    if n:
        places = [q * (n - 1) for q in (0.25, 0.5, 0.75)]
        positions = [min(int(p) + i, n - 1) for p in places for i in (0, 1)]
        found = values_at(v, positions, n, keep)
        quartiles = [low + p % 1 * (high - low) for p, low, high in zip(places, found[::2], found[1::2])]
    return scores.sparkSession.createDataFrame(
        [(n, least, *quartiles, most, variance)],
        "n_scores bigint, min_score double, p25 double, p50 double, p75 double, max_score double, variance double")
