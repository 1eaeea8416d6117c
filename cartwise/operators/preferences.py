"""Purchase totals and nested preference lists per shopper and subcategory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER, lit_date


# Quantities and money are summed as decimals, so totals do not depend on the
# order in which partial sums meet.
EXACT = "decimal(38,6)"


def card_day_visits(reminder_lines: DataFrame) -> DataFrame:
    """One visit per card, subcat, item and day across channels, qty and spend summed exactly."""
    return reminder_lines.groupBy("member", "card", "subcat", "item", "sale_date").agg(
        F.sum(F.col("qty").cast(EXACT)).alias("qty"), F.sum(F.col("amount").cast(EXACT)).alias("spend")
    )


def attribute_visits(visits: DataFrame, directory: DataFrame, on_member_only: bool) -> DataFrame:
    """Attach the directory's shopper key, keeping visits from the creation date.

    On the membership directory the join is on member alone and the card
    becomes the primary card; on the card directory it is on member and card.
    """
    if on_member_only:
        d = directory.select("member", F.col("card").alias("_dcard"), "created")
        j = visits.join(d, "member", "inner").drop("card").withColumnRenamed("_dcard", "card")
    else:
        d = directory.select("member", "card", "created")
        j = visits.join(d, ["member", "card"], "inner")
    return j.where(F.col("sale_date") >= F.col("created"))


def attribute_visits_by_roster(visits: DataFrame, roster_cards: DataFrame) -> DataFrame:
    """Attach the roster's primary card, keeping visits from the creation date (no upper bound)."""
    r = roster_cards.where(F.col("primary_card").isNotNull()).select("member", "card", "created", "primary_card")
    j = visits.join(r, ["member", "card"], "inner").where(F.col("sale_date") >= F.col("created"))
    return j.drop("card").withColumnRenamed("primary_card", "card")


def purchase_totals(attributed: DataFrame, split_date: dt.date) -> DataFrame:
    """Visits, quantity and spend before and from the split date per shopper and item."""
    before = F.col("sale_date") < lit_date(split_date)
    return attributed.groupBy(*SHOPPER, "subcat", "item").agg(
        F.count_if(before).alias("before_visits"),
        _total(before, "qty").alias("before_qty"),
        _total(before, "spend").alias("before_spend"),
        F.count_if(~before).alias("after_visits"),
        _total(~before, "qty").alias("after_qty"),
        _total(~before, "spend").alias("after_spend"),
    )


def _total(pred, column: str):
    return F.coalesce(F.sum(F.when(pred, F.col(column).cast(EXACT))).cast("double"), F.lit(0.0))


def _side(prefix: str):
    visits = F.col(f"{prefix}_visits")
    entry = F.struct(
        (-visits).alias("k"), F.col("item").alias("item"), visits.alias("visits"),
        F.col(f"{prefix}_qty").alias("qty"), F.col(f"{prefix}_spend").alias("spend"),
    )
    collected = F.sort_array(F.collect_list(F.when(visits > 0, entry)))
    return F.transform(
        collected, lambda x: F.struct(x["item"].alias("item"), x["visits"].alias("visits"),
                                      x["qty"].alias("qty"), x["spend"].alias("spend"))
    ).alias(prefix)


def preference_lists(totals: DataFrame) -> DataFrame:
    """Per shopper and subcat, before and after arrays, most visited first, then by item."""
    return totals.groupBy(*SHOPPER, "subcat").agg(_side("before"), _side("after"))


def lapsed_codes(totals: DataFrame) -> DataFrame:
    """Shopper and subcat pairs with a non-empty "before" list."""
    return totals.where(F.col("before_visits") > 0).select(*SHOPPER, "subcat").distinct()


def rank_shopper_items(totals: DataFrame) -> DataFrame:
    """Position by total visits within shopper and subcat, ties by item."""
    visits = (F.col("before_visits") + F.col("after_visits")).alias("visits")
    w = Window.partitionBy(*SHOPPER, "subcat").orderBy(F.col("visits").desc(), F.col("item").asc())
    return totals.select(*SHOPPER, "subcat", "item", visits).withColumn("rank", F.row_number().over(w))
