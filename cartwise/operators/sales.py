"""Sales lines: cleaning, reclassification, training windows and channel stacking.

Filters are plain column predicates so Catalyst pushes them into the Parquet
scan.  A taxonomy that the caller has marked for broadcast keeps the lines where
they are; otherwise the join is the planner's choice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import lit_date, short_code_ok, subcat_code
from cartwise.sources.files import read_snapshot
from cartwise.sources.tables import STORE_COLUMNS


class EmptyWindowError(RuntimeError):
    """No sales line is left to train on."""


def clean_store_sales(store: DataFrame, excluded=(91, 97)) -> DataFrame:
    """Store lines with qty > 0, amount > 0 and a recorded merchandise subcategory."""
    return store.where(
        (F.col("qty") > 0)
        & (F.col("amount") > 0)
        & F.col("subcategory").isNotNull()
        & ~F.col("subcategory").isin(list(excluded))
    )


def clean_online_sales(online: DataFrame) -> DataFrame:
    """Online lines with unit_price > 0 and qty > 0."""
    return online.where((F.col("unit_price") > 0) & (F.col("qty") > 0))


def online_as_store(online: DataFrame, club=None) -> DataFrame:
    """Online lines in the store layout: amount = unit_price * qty; club, household, cost 0."""
    return online.select(
        F.lit(None).cast("bigint").alias("visit"),
        (club if club is not None else F.lit(0)).cast("int").alias("club"),
        "item",
        F.lit(0).cast("bigint").alias("household"),
        "member", "card", "category", "subcategory",
        (F.col("unit_price") * F.col("qty")).alias("amount"),
        "qty", "unit_price",
        F.lit(0.0).alias("unit_cost"),
        "sale_date",
        F.lit("online").alias("channel"),
    )


def store_with_channel(store: DataFrame) -> DataFrame:
    return store.select(*STORE_COLUMNS, F.lit("store").alias("channel"))


def unify_sales(clean_store: DataFrame, clean_online: DataFrame) -> DataFrame:
    """Cleaned store lines stacked with cleaned online lines cast to the store layout."""
    return store_with_channel(clean_store).unionByName(online_as_store(clean_online))


def credit_online_to_clubs(clean_store: DataFrame, clean_online: DataFrame, clubs=(9001, 9002)) -> DataFrame:
    """Store lines plus each online line copied once to every fulfilment club."""
    club = F.explode(F.array(*[F.lit(c) for c in clubs]))
    copies = clean_online.select("*", club.alias("_club"))
    return store_with_channel(clean_store).unionByName(online_as_store(copies, F.col("_club")))


def item_taxonomy(items: DataFrame, ds: dt.date) -> DataFrame:
    """Distinct (item, category, subcategory) of one catalog snapshot."""
    return (
        read_snapshot(items, "ds", ds)
        .select("item", "category", "subcategory")
        .distinct()
    )


def reclassify(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Replace recorded category codes with the catalog's, dropping unknown items."""
    return lines.drop("category", "subcategory").join(taxonomy, "item", "inner")


def sales_lines(clean_store: DataFrame, clean_online: DataFrame) -> DataFrame:
    """Both channels as (channel, member, card, item, category, subcategory, sale_date, qty, spend)."""
    store = clean_store.select(
        F.lit("store").alias("channel"), "member", "card", "item", "category", "subcategory",
        "sale_date", "qty", F.col("amount").alias("spend"),
    )
    online = clean_online.select(
        F.lit("online").alias("channel"), "member", "card", "item", "category", "subcategory",
        "sale_date", "qty", (F.col("unit_price") * F.col("qty")).alias("spend"),
    )
    return store.unionByName(online)


def reclassify_sales(clean_store: DataFrame, clean_online: DataFrame, taxonomy: DataFrame) -> DataFrame:
    cols = ["channel", "member", "card", "item", "category", "subcategory", "sale_date", "qty", "spend"]
    return reclassify(sales_lines(clean_store, clean_online), taxonomy).select(*cols)


def in_window(start: dt.date, end: dt.date, column: str = "sale_date"):
    return F.col(column).between(lit_date(start), lit_date(end))


def subcat_lines(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """In-window lines with a shopper and valid codes, tagged with their subcat code."""
    kept = lines.where(
        in_window(start, end)
        & F.col("member").isNotNull()
        & F.col("card").isNotNull()
        & short_code_ok(F.col("category"))
        & short_code_ok(F.col("subcategory"))
    )
    return kept.withColumn("subcat", subcat_code(F.col("category"), F.col("subcategory")))


def training_sales_subcat(reclassified: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return subcat_lines(reclassified, start, end).select(
        "channel", "member", "card", "item", "subcat", "sale_date"
    )


def training_sales_item(clean_store: DataFrame, clean_online: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """In-window lines with a shopper and an item; no catalog involved."""
    cols = ["member", "card", "item", "sale_date"]
    both = clean_store.select(F.lit("store").alias("channel"), *cols).unionByName(
        clean_online.select(F.lit("online").alias("channel"), *cols)
    )
    return both.where(
        in_window(start, end)
        & F.col("member").isNotNull()
        & F.col("card").isNotNull()
        & F.col("item").isNotNull()
    )


def in_any_window(windows: Iterable[tuple[dt.date, dt.date]]) -> Column:
    return reduce(Column.__or__, [in_window(*window) for window in windows])


def reminder_sales(unified: DataFrame, taxonomy: DataFrame, *windows: tuple) -> DataFrame:
    """Reclassified lines of any of the windows: the reminder window and the same period years back."""
    lines = reclassify(unified, taxonomy).where(
        (F.col("qty") > 0)
        & (F.col("amount") > 0)
        & F.col("member").isNotNull()
        & F.col("card").isNotNull()
        & short_code_ok(F.col("category"))
        & short_code_ok(F.col("subcategory"))
        & in_any_window(windows)
    )
    return lines.select(
        "channel", "member", "card", "item",
        subcat_code(F.col("category"), F.col("subcategory")).alias("subcat"),
        "sale_date", "qty", "amount",
    )


def subcat_code_census(store: DataFrame) -> DataFrame:
    """Every recorded (category, subcategory) pair with its code and line count."""
    return store.groupBy("category", "subcategory").agg(F.count(F.lit(1)).alias("lines")).select(
        "category", "subcategory",
        subcat_code(F.col("category"), F.col("subcategory")).alias("subcat"),
        "lines",
    )


def filter_volume(store: DataFrame, online: DataFrame, taxonomy: DataFrame, start, end, excluded=(91, 97)) -> DataFrame:
    """Per channel: rows read, cleaned, reclassified and in the training window.

    One pass per channel: the catalog is left-joined once and each stage is a
    conditional count.  The taxonomy has one row per item, so the left join
    keeps the row count.  The run fails when no line survives the window.
    """
    known = taxonomy.select("item", F.lit(True).alias("_known"),
                            F.col("category").alias("_cat"), F.col("subcategory").alias("_sub"))

    def counts(df, channel, clean_pred):
        j = df.join(known, "item", "left")
        kept = (
            clean_pred & F.col("_known").isNotNull()
        )
        windowed = (
            kept & in_window(start, end)
            & F.col("member").isNotNull() & F.col("card").isNotNull()
            & short_code_ok(F.col("_cat")) & short_code_ok(F.col("_sub"))
        )
        return j.agg(
            F.count(F.lit(1)).alias("read_rows"),
            F.count_if(F.coalesce(clean_pred, F.lit(False))).alias("cleaned"),
            F.count_if(F.coalesce(kept, F.lit(False))).alias("reclassified"),
            F.count_if(F.coalesce(windowed, F.lit(False))).alias("in_window"),
        ).select(F.lit(channel).alias("channel"), "*")

    store_clean = (
        (F.col("qty") > 0) & (F.col("amount") > 0)
        & F.col("subcategory").isNotNull() & ~F.col("subcategory").isin(list(excluded))
    )
    online_clean = (F.col("unit_price") > 0) & (F.col("qty") > 0)
    rows = counts(store, "store", store_clean).unionByName(counts(online, "online", online_clean)).collect()
    if not sum(r["in_window"] for r in rows):
        raise EmptyWindowError("no sales line survives the training window")
    return store.sparkSession.createDataFrame(
        rows, "channel string, read_rows bigint, cleaned bigint, reclassified bigint, in_window bigint")
