"""Seasonality and weekday profiles, and the factors the scorers apply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import lit_date

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def seasonality_slice(season: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """First-of-month rows inside the window."""
    return season.where(
        F.col("month_start").between(lit_date(start), lit_date(end))
        & (F.dayofmonth("month_start") == 1)
    )


def monthly_profile(season: DataFrame, key: str = "subcat") -> DataFrame:
    """m1..m12 per key: the largest factor of each calendar month, 0 when absent."""
    month = F.month("month_start")
    aggs = [
        F.coalesce(F.max(F.when(month == m, F.col("factor"))), F.lit(0.0)).alias(f"m{m}")
        for m in range(1, 13)
    ]
    return season.groupBy(key).agg(*aggs)


def target_season_factor(vocabulary: DataFrame, profile: DataFrame, month: int) -> DataFrame:
    """Factor of the target month per recommendable code; 1 for a code with no profile."""
    p = profile.select(F.col("subcat").alias("target"), F.col(f"m{month}").alias("_f"))
    return vocabulary.join(p, "target", "left").select(
        "target", F.coalesce(F.col("_f"), F.lit(1.0)).alias("factor")
    )


def weekday_profile(factors: DataFrame) -> DataFrame:
    """Monday-to-Sunday shares (factor / 7) per item; day 1 is Sunday; a missing day is 0.

    An item without any valid day has a row of zeros.
    """
    pos = F.when(F.col("day").between(1, 7), F.pmod(F.col("day") - 2, F.lit(7)))  # Monday = 0 ... Sunday = 6
    aggs = [
        F.coalesce(F.max(F.when(pos == i, F.col("factor"))) / F.lit(7.0), F.lit(0.0)).alias(name)
        for i, name in enumerate(WEEKDAYS)
    ]
    return factors.groupBy("item").agg(*aggs)


def attach_weekday_profile(recs: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the item's weekday shares; an item without a profile gets 1/7 per day."""
    joined = recs.join(profile, "item", "left")
    cols = [c for c in recs.columns]
    return joined.select(
        *cols, *[F.coalesce(F.col(d), F.lit(1.0 / 7.0)).alias(d) for d in WEEKDAYS]
    )


def item_season_factors(season: DataFrame, month: dt.date) -> DataFrame:
    """The largest factor per item for one month."""
    return (
        season.where(F.col("month_start") == lit_date(month))
        .groupBy("item").agg(F.max("factor").alias("factor"))
    )


def apply_anchor_seasonality(edges: DataFrame, factors: DataFrame) -> DataFrame:
    """w = sim * factor of the anchor; anchors with no factor are dropped."""
    f = factors.select(F.col("item").alias("anchor"), "factor")
    return edges.join(f, "anchor", "inner").select(
        "anchor", "target", "sim", "factor", (F.col("sim") * F.col("factor")).alias("w")
    )
