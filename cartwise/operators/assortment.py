"""Catalog, club stock, club item popularity and the best available item per club."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import lit_date
from cartwise.operators.sales import reclassify, subcat_lines

CATALOG_COLUMNS = ["item", "category", "subcategory", "shelf_number", "description", "product_description",
                   "product_id"]


def item_catalog(items: DataFrame, ds: dt.date) -> DataFrame:
    """The catalog snapshot's distinct rows, projected for export."""
    return items.where(F.col("ds") == lit_date(ds)).select(*CATALOG_COLUMNS).distinct()


def club_availability(stock: DataFrame, items: DataFrame, stock_ds: dt.date, catalog_ds: dt.date,
                      exempt, sellable=("A", "S", "C", "O")) -> DataFrame:
    """(item, club) in a sellable status and in stock, unless the category is exempt."""
    s = stock.where(F.col("ds") == lit_date(stock_ds)).select("item", "club", "status", "on_hand")
    c = items.where(F.col("ds") == lit_date(catalog_ds)).select("item", "category").distinct()
    return (
        s.join(c, "item", "inner")
        .where(
            F.col("status").isin(list(sellable))
            & F.col("category").isNotNull()
            & (F.col("category").isin(list(exempt)) | (F.col("on_hand") > 0))
        )
        .select("item", "club").distinct()
    )


def club_item_popularity(credited: DataFrame, taxonomy: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sales lines per club, subcat and item; every repeated line counts."""
    lines = subcat_lines(reclassify(credited, taxonomy), start, end)
    return lines.groupBy("club", "subcat", "item").agg(F.count(F.lit(1)).alias("lines"))


def rank_club_items(popularity: DataFrame) -> DataFrame:
    """Position 1, 2, ... by lines descending within club and subcat, ties by item."""
    w = Window.partitionBy("club", "subcat").orderBy(F.col("lines").desc(), F.col("item").asc())
    return popularity.select("club", "subcat", "item", F.row_number().over(w).alias("rank"))


def rank_global_items(popularity: DataFrame) -> DataFrame:
    """Position within subcat across clubs by total lines, ties by item."""
    totals = popularity.groupBy("subcat", "item").agg(F.sum("lines").alias("lines"))
    w = Window.partitionBy("subcat").orderBy(F.col("lines").desc(), F.col("item").asc())
    return totals.select("subcat", "item", "lines", F.row_number().over(w).alias("rank"))


def best_available_item(ranks: DataFrame, available: DataFrame) -> DataFrame:
    """Per club and subcat, the best-ranked item available there; ranks precede availability."""
    kept = ranks.join(available, ["item", "club"], "left_semi")
    return kept.groupBy("club", "subcat").agg(
        F.min_by("item", "rank").alias("item"), F.min("rank").alias("rank")
    )


def assortment_gaps(wishes: DataFrame, best: DataFrame, ranks: DataFrame, stock: DataFrame, stock_ds: dt.date) -> DataFrame:
    """Codes that shoppers of a club would be recommended but for which it has no item, and the item to restock.

    ``wishes`` has a (club, subcat) row per shopper.  They are counted first, so
    the joins see one row per club and code.  ``item`` is the club's best seller
    of the code, with its stock there; all three are null if it never sold one.
    """
    wanted = wishes.where("club is not null").groupBy("club", "subcat").agg(F.count(F.lit(1)).alias("members"))
    missing = wanted.join(best, ["club", "subcat"], "left_anti")
    top = ranks.where("rank = 1").select("club", "subcat", "item")
    held = stock.where(F.col("ds") == lit_date(stock_ds)).select("item", "club", "status", "on_hand").distinct()
    return missing.join(top, ["club", "subcat"], "left").join(held, ["item", "club"], "left").select(
        "club", "subcat", "members", "item", "status", "on_hand")
