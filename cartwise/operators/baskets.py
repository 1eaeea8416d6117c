"""What is bought together and when: similarity and calendar factors from baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import subcat_code
from cartwise.operators.sales import in_window


def basket_keys(clean_store: DataFrame, clean_online: DataFrame, taxonomy: DataFrame, start: dt.date,
                end: dt.date) -> DataFrame:
    """Distinct (grain, key, basket, sale_date) of the lines in a window, guests included.

    A basket is one store visit or one online order.  At grain ``item`` the key
    is the item, at grain ``subcat`` the item's code in the catalog; lines
    without a valid code have none.
    """
    store = clean_store.select(F.concat(F.lit("visit "), F.col("visit")).alias("basket"), "item", "sale_date")
    online = clean_online.select(F.concat(F.lit("order "), F.trim("order_id")).alias("basket"), "item", "sale_date")
    lines = store.unionByName(online).where(in_window(start, end)).distinct()
    coded = lines.join(taxonomy, "item").withColumn("key", subcat_code(F.col("category"), F.col("subcategory")))
    items = lines.select(F.lit("item").alias("grain"), F.col("item").cast("string").alias("key"), "basket", "sale_date")
    codes = coded.where(F.col("key").isNotNull()).select(F.lit("subcat").alias("grain"), "key", "basket", "sale_date")
    return items.unionByName(codes.distinct())


def basket_similarity(keys: DataFrame) -> DataFrame:
    """(grain, anchor, target, raw, cosine) for every ordered pair of keys that share a basket.

    ``raw`` counts the shared baskets and ``cosine`` divides it by the root of
    the product of both keys' baskets.  Each pair is counted in one direction.
    """
    held = keys.select("grain", "key", "basket").distinct()
    a = held.select("grain", "basket", F.col("key").alias("anchor"))
    b = held.select("grain", "basket", F.col("key").alias("target"))
    shared = a.join(b, ["grain", "basket"]).where("anchor < target").groupBy("grain", "anchor", "target").agg(
        F.count(F.lit(1)).alias("raw"))
    n = held.groupBy("grain", "key").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared.join(n.select("grain", F.col("key").alias("anchor"), F.col("n").alias("_a")), ["grain", "anchor"]).join(
        n.select("grain", F.col("key").alias("target"), F.col("n").alias("_t")), ["grain", "target"])
    cosine = F.col("raw") / F.sqrt(F.col("_a").cast("double") * F.col("_t"))
    both = F.explode(F.array(F.struct("anchor", "target"), F.struct(
        F.col("target").alias("anchor"), F.col("anchor").alias("target"))))
    return pairs.select("grain", both.alias("pair"), "raw", cosine.alias("cosine")).select("grain", "pair.*", "raw", "cosine")


def calendar_factors(keys: DataFrame) -> DataFrame:
    """(calendar, grain, key, period, visits, factor): how a key's visits spread over months and weekdays.

    A factor is 1 in an average period: 12 times a month's share of the key's
    visits, or, for items alone, 7 times a weekday's (1 is Sunday).
    """
    days = keys.groupBy("grain", "key", "sale_date").agg(F.count(F.lit(1)).alias("visits"))
    month = F.struct(F.lit("month").alias("calendar"), F.month("sale_date").alias("period"), F.lit(12).alias("periods"))
    weekday = F.struct(F.lit("weekday").alias("calendar"), F.dayofweek("sale_date").alias("period"), F.lit(7).alias("periods"))
    placed = days.withColumn("at", F.explode(F.when(F.col("grain") == "item", F.array(month, weekday)).otherwise(F.array(month))))
    visits = placed.groupBy("at.calendar", "grain", "key", "at.period", "at.periods").agg(F.sum("visits").alias("visits"))
    total = F.sum("visits").over(Window.partitionBy("calendar", "grain", "key"))  # 12 rows at most
    return visits.select("calendar", "grain", "key", "period", "visits", (F.col("periods") * F.col("visits") / total).alias("factor"))
