"""Turning scores into ranked, diversified feeds and their nested documents.

Per-shopper windows are bounded by the shopper's scored codes (at most the
vocabulary), so even the largest membership fits one task; Spark plans the
rank filters as window group limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER, code_category, code_subcategory
from cartwise.functions.sizing import SIDE_TABLE_ROW_LIMIT, broadcast_if_small
from cartwise.operators.seasonality import WEEKDAYS, attach_weekday_profile

FEED_COLUMNS = [*SHOPPER, "rank", "item", "description", "category", "subcategory", "shelf_number",
                "product_id", "score", *WEEKDAYS]


#: Schema of a published membership document.
MEMBER_DOCUMENT = (
    "membershipNumber string, recoItems array<struct<mdsFamId:bigint,itemDesc:string,categoryId:int,subCategoryId:int,"
    "itemNbr:bigint,productId:string,relevanceScore:double,popupReason:string,weekRatio:struct<"
    + ",".join(f"{d.capitalize()}:double" for d in WEEKDAYS) + ">>>")


def shortlist(scores: DataFrame, k: int = 100) -> DataFrame:
    """The k best codes per shopper by score, ties by code."""
    w = Window.partitionBy(*SHOPPER).orderBy(F.col("score").desc(), F.col("subcat").asc())
    return scores.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def assign_club_item(scores: DataFrame, directory: DataFrame, best: DataFrame,
                     limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """The best available item at the shopper's home club for each scored code; no fallback club.

    The scores are partitioned by membership here, once.  The (club, subcat)
    table is broadcast when its size is proven small, so they stay so into the
    feed windows and the documents made of them; the directory comes to them.
    """
    scores = scores.repartition("member")
    d = directory.where(F.col("home_club").isNotNull()).select(*SHOPPER, F.col("home_club").alias("club")).repartition("member")
    b = broadcast_if_small(best.select("club", "subcat", "item"), limit)
    return scores.join(d, list(SHOPPER), "inner").join(b, ["club", "subcat"], "inner").select(
        *SHOPPER, "subcat", "score", "club", "item"
    )


def expand_club_items(scores: DataFrame, directory: DataFrame, ranks: DataFrame, available: DataFrame) -> DataFrame:
    """Every available ranked item of the code at the home club, score + 1e-8 / rank."""
    d = directory.where(F.col("home_club").isNotNull()).select(*SHOPPER, F.col("home_club").alias("club"))
    r = ranks.join(available, ["item", "club"], "left_semi")
    return scores.join(d, list(SHOPPER), "inner").join(r, ["club", "subcat"], "inner").select(
        *SHOPPER, "subcat", "item", "rank",
        (F.col("score") + F.lit(1e-8) / F.col("rank").cast("double")).alias("score"),
    )


def split_codes(recs: DataFrame) -> DataFrame:
    """category and subcategory from the two halves of the subcat code."""
    return recs.withColumn("category", code_category(F.col("subcat"))).withColumn(
        "subcategory", code_subcategory(F.col("subcat"))
    )


def known_items(recs: DataFrame, catalog: DataFrame, codes_from_catalog: bool, limit: int) -> DataFrame:
    """Keep recommendations of catalog items, taking their codes from the catalog at item grain.

    Only item keys (and codes) travel here, a side small enough to broadcast
    once checked; the descriptions are attached after the top-N cut.
    """
    cols = ["item", "category", "subcategory"] if codes_from_catalog else ["item"]
    return recs.join(broadcast_if_small(catalog.select(*cols).distinct(), limit), "item", "inner")


def attach_details(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add description, shelf number and product id to the ranked rows."""
    return ranked.join(catalog.select("item", "description", "shelf_number", "product_id"), "item", "inner")


def diversify(recs: DataFrame, cap: int, length: int, order) -> DataFrame:
    """At most ``cap`` per shopper and category, then the top ``length`` per shopper, ranked."""
    w_cat = Window.partitionBy(*SHOPPER, "category").orderBy(*order)
    capped = recs.withColumn("_rc", F.row_number().over(w_cat)).where(F.col("_rc") <= cap).drop("_rc")
    w = Window.partitionBy(*SHOPPER).orderBy(*order)
    return capped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= length)


def ranked_recs(recs: DataFrame, catalog: DataFrame, cap: int, length: int, grain: str,
                limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """The recommendations that make the feed, with their ranks: catalog items only, diversified."""
    if grain == "subcat":
        with_codes = known_items(split_codes(recs), catalog, False, limit)
        order = [F.col("score").desc(), F.col("subcat").asc(), F.col("item").asc()]
    else:
        with_codes = known_items(recs, catalog, True, limit)
        order = [F.col("score").desc(), F.col("item").asc()]
    return diversify(with_codes, cap, length, order)


def feed_rows(recs: DataFrame, catalog: DataFrame, weekday: DataFrame, cap: int, length: int,
              grain: str, limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Flat ranked feed rows: the feed's recommendations with details and weekday shares added."""
    ranked = ranked_recs(recs, catalog, cap, length, grain, limit)
    return attach_weekday_profile(attach_details(ranked, catalog), weekday).select(*FEED_COLUMNS)


def _rec_struct():
    return F.struct(
        F.col("item").alias("mdsFamId"),
        F.col("description").alias("itemDesc"),
        F.col("category").alias("categoryId"),
        F.col("subcategory").alias("subCategoryId"),
        F.col("shelf_number").alias("itemNbr"),
        F.col("product_id").alias("productId"),
        F.col("score").alias("relevanceScore"),
        F.lit("Recommended").alias("popupReason"),
        F.struct(*[F.col(d).alias(d.capitalize()) for d in WEEKDAYS]).alias("weekRatio"),
    )


def _ordered_recs():
    collected = F.sort_array(F.collect_list(F.struct(F.col("rank").alias("rank"), _rec_struct().alias("rec"))))
    return F.transform(collected, lambda x: x["rec"])


def nest_member_feed(rows: DataFrame) -> DataFrame:
    """One document per membership number: its ordered recommendations.

    Feed rows are partitioned by membership, so grouping by the number itself moves none of them.
    """
    return rows.groupBy("member").agg(_ordered_recs().alias("recoItems")).select(
        F.col("member").cast("string").alias("membershipNumber"), "recoItems")


def nest_cardholder_feed(rows: DataFrame) -> DataFrame:
    """One document per membership number, holding each card's number and ordered recommendations."""
    per_card = rows.groupBy("member", "card").agg(_ordered_recs().alias("recoItems"))
    holders = F.sort_array(F.collect_list(F.struct("card", "recoItems")))
    return per_card.groupBy("member").agg(
        F.transform(holders, lambda x: F.struct(x["card"].cast("string").alias("cardHolder"),
                                                x["recoItems"].alias("recoItems"))).alias("cardholders")).select(
        F.col("member").cast("string").alias("membershipNumber"), "cardholders")


def active_member_scores(scores: DataFrame, active: DataFrame) -> DataFrame:
    """Flat feed of active memberships' scores, the card dropped."""
    a = active.select(F.col("member").alias("_m"), F.col("created").alias("_cr")).distinct()
    cond = (scores["member"] == a["_m"]) & scores["created"].eqNullSafe(a["_cr"])
    return scores.join(a, cond, "left_semi").select("member", "created", "subcat", "score").distinct()


def purchase_habits(totals: DataFrame) -> DataFrame:
    """Per shopper and code: the item bought on most days of the training window, ties to the smaller, and
    whether the code was bought before it."""
    recent = F.when(F.col("after_visits") > 0, F.struct(-F.col("after_visits"), "item"))
    return totals.groupBy(*SHOPPER, "subcat").agg(
        F.min_by("item", recent).alias("top_item"), F.max(F.col("before_visits") > 0).alias("lapsed"))


def explain_recommendations(ranked: DataFrame, anchors: DataFrame, habits: DataFrame, catalog: DataFrame,
                            limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Each recommendation with the bought code and item behind it, and whether it is a reminder.

    ``anchors`` names the code that gave each (shopper, subcat) its score.  Only
    the feed's rows are looked up, so the scores are read but not fanned out.
    """
    rows = ranked.select(*SHOPPER, "rank", "item", "subcat")
    rows = rows.join(anchors.select(*SHOPPER, "subcat", "anchor"), [*SHOPPER, "subcat"], "left")
    rows = rows.join(habits.select(*SHOPPER, "subcat", "lapsed"), [*SHOPPER, "subcat"], "left")
    bought = habits.select(*SHOPPER, F.col("subcat").alias("anchor"), F.col("top_item").alias("anchor_item"))
    names = catalog.select(F.col("item").alias("anchor_item"), F.col("description").alias("anchor_description")).distinct()
    named = rows.join(bought, [*SHOPPER, "anchor"], "left").join(broadcast_if_small(names, limit), "anchor_item", "left")
    return named.select(*SHOPPER, "rank", "item", "subcat", "anchor", "anchor_item", "anchor_description",
                        F.coalesce("lapsed", F.lit(False)).alias("reminder"))


def feed_changes(today: DataFrame, yesterday: DataFrame) -> DataFrame:
    """What a serving store must do to get from yesterday's feed to today's, one row per member whose list differs.

    ``action`` is add, replace or remove; ``entered``, ``left`` and ``kept`` count
    the items only in today's list, only in yesterday's, and in both.  A new
    order alone is a replacement.
    """
    both = today.select("member", "rank", "item", F.lit(True).alias("new")).unionByName(
        yesterday.select("member", "rank", "item", F.lit(False).alias("new")))
    entry = F.struct("rank", "item")
    lists = both.groupBy("member").agg(*[
        F.transform(F.sort_array(F.collect_list(F.when(F.col("new") == new, entry))), lambda x: x["item"]).alias(name)
        for name, new in (("now", True), ("was", False))])
    action = F.when(F.size("was") == 0, "add").when(F.size("now") == 0, "remove").otherwise("replace")
    return lists.where("now != was").select(
        "member", action.alias("action"),
        F.size(F.array_except("now", "was")).cast("bigint").alias("entered"),
        F.size(F.array_except("was", "now")).cast("bigint").alias("left"),
        F.size(F.array_intersect("now", "was")).cast("bigint").alias("kept"))
