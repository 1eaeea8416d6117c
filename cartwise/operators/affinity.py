"""Time-decayed affinity and its per-key decile normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER, decay_weight, from_units, weight_units


def daily_visits(lines: DataFrame, key: str, as_of: dt.date, tau_days: float = 180.0) -> DataFrame:
    """One decayed visit per card, key, day and channel; quantity and spend play no part."""
    return (
        lines.select("member", "card", key, "sale_date", "channel").distinct()
        .withColumn("weight", decay_weight(F.col("sale_date"), as_of, tau_days))
    )


def decayed_affinity(visits: DataFrame, key: str, as_of: dt.date, tau_days: float = 180.0,
                     shopper=SHOPPER) -> DataFrame:
    """Sum of exp(-days / tau) per shopper and key.

    Weights are summed as whole 1e-12 units, so the result does not depend on
    the order in which partial sums meet.
    """
    units = weight_units(decay_weight(F.col("sale_date"), as_of, tau_days))
    return (
        visits.groupBy(*shopper, key)
        .agg(F.sum(units).alias("_units"))
        .select(*shopper, key, from_units(F.col("_units")).alias("affinity"))
    )


def quantile_normalise(affinity: DataFrame, key: str, n: int = 10, value: str = "affinity",
                       out: str = "decile", shopper=SHOPPER, materialize=None) -> DataFrame:
    """Map each shopper's value to the bucket of its key's distribution across shoppers.

    With m rows for the key and r rows strictly below the value, the result is
    0.1 when m = 1, else max(1, ceil(n r / (m - 1))) / n.  Equal values share
    the lowest bucket.

    No key is ever ranked in one task.  Rows are counted per (key, value);
    the counts are range-partitioned on (key, value), so a key held by most
    shoppers spans many partitions; each partition ranks its own slice, and
    a small table of per-partition counts gives every slice its offset
    within the key.  ``materialize`` (a function that writes a DataFrame and
    returns the written copy) pins the range partition of each value, which
    is read twice; without it the ranks come from one window per key.
    """
    units = F.round(F.col(value) * F.lit(1e12)).cast("bigint")
    scored = affinity.withColumn("_u", units)
    hist = scored.groupBy(key, "_u").agg(F.count(F.lit(1)).alias("_c"))
    if materialize is None:
        ranks = _ranks_by_key(hist, key)
    else:
        ranks = _ranks_by_range(materialize(hist.repartitionByRange(key, "_u").withColumn(
            "_p", F.spark_partition_id())), key)
    r, m = F.col("_r"), F.col("_m")
    bucket = F.greatest(F.lit(1), F.floor((r * n + m - 2) / (m - 1)).cast("bigint"))
    decile = F.when(m == 1, F.lit(1.0 / n)).otherwise(bucket.cast("double") / F.lit(float(n)))
    return scored.join(ranks, [key, "_u"], "inner").select(*shopper, key, decile.alias(out))


def _ranks_by_key(hist: DataFrame, key: str) -> DataFrame:
    before = Window.partitionBy(key).orderBy("_u").rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(
        key, "_u",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_r"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_m"),
    )


def _ranks_by_range(ranged: DataFrame, key: str) -> DataFrame:
    """Ranks from range partitions: local running counts plus each slice's offset in its key."""
    local = Window.partitionBy("_p", key).orderBy("_u").rowsBetween(Window.unboundedPreceding, -1)
    sliced = ranged.select(key, "_u", "_p", F.coalesce(F.sum("_c").over(local), F.lit(0)).alias("_lr"))
    # One row per (partition, key): at most partitions + keys rows.
    slices = ranged.groupBy("_p", key).agg(F.sum("_c").alias("_pc"))
    prior = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_p", key,
        F.coalesce(F.sum("_pc").over(prior), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(key)).alias("_m"),
    )
    return sliced.join(offsets, ["_p", key], "inner").select(
        key, "_u", (F.col("_off") + F.col("_lr")).alias("_r"), "_m"
    )


def roll_affinity(before: DataFrame, entered: DataFrame, left: DataFrame, key: str, days: int, as_of: dt.date,
                  tau_days: float = 180.0, shopper=SHOPPER) -> DataFrame:
    """The affinity at ``as_of`` from that of ``days`` earlier: aged, with the visits that entered the window and without those that left.

    ``before`` and the result have (shopper, key, affinity, visits).  ``visits``
    counts what a sum is made of, so a key whose last visit has left has no
    row.  Each roll rounds a sum by at most 1e-12.
    """
    aged = before.select(*shopper, key, weight_units(F.col("affinity") * F.exp(F.lit(-days / tau_days))).alias("_units"), "visits")
    weight = weight_units(decay_weight(F.col("sale_date"), as_of, tau_days))
    moved = [rows.select(*shopper, key, (weight * sign).alias("_units"), F.lit(sign).cast("long").alias("visits"))
             for rows, sign in ((entered, 1), (left, -1))]
    sums = aged.unionByName(moved[0]).unionByName(moved[1]).groupBy(*shopper, key).agg(
        F.sum("_units").alias("_units"), F.sum("visits").alias("visits"))
    return sums.where("visits > 0").select(*shopper, key, from_units(F.greatest("_units", F.lit(0))).alias("affinity"), "visits")
