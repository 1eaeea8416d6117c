"""How well each scoring method foresaw what memberships went on to buy."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER
from cartwise.operators import sales
from cartwise.operators import shoppers as shop
from cartwise.plans.run import ScoringRun

METHODS = ("subcat_member_scores", "score_max", "score_weighted_mean", "score_idf_mean", "score_idf_max")


def newly_bought(run: ScoringRun, until: dt.date) -> DataFrame:
    """Codes that each shopper bought from the run date to ``until`` and not in the training window."""
    lines = sales.training_sales_subcat(run.reclassify_sales, run.cfg.run_date, until)
    later = shop.attribute_to_membership(shop.distinct_visits(lines, "subcat"), run.member_directory, "subcat")
    known = run.member_subcat_affinity.select(*SHOPPER, "subcat", F.lit(True).alias("_known"))
    rows = later.select(*SHOPPER, "subcat", F.lit(False).alias("_known")).unionByName(known)
    return rows.groupBy(*SHOPPER, "subcat").agg(F.max("_known").alias("_known")).where("not _known").drop("_known")


def hit_rates(scores: DataFrame, bought: DataFrame, method: str, length: int) -> DataFrame:
    """One row: the shoppers with both recommendations and new purchases, and how far these agree."""
    score = F.round("score", 12)
    best = Window.partitionBy(*SHOPPER).orderBy(score.desc(), F.col("subcat"))
    top = scores.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= length)
    marked = top.select(*SHOPPER, "subcat", F.lit(1).alias("r"), F.lit(0).alias("b")).unionByName(
        bought.select(*SHOPPER, "subcat", F.lit(0).alias("r"), F.lit(1).alias("b")))
    codes = marked.groupBy(*SHOPPER, "subcat").agg(F.max("r").alias("r"), F.max("b").alias("b"))
    each = codes.groupBy(*SHOPPER).agg(F.sum("r").alias("r"), F.sum("b").alias("b"), F.sum(F.col("r") * F.col("b")).alias("h"))
    whole = each.where("r > 0 and b > 0").agg(F.count(F.lit(1)).alias("shoppers"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("r", "recommended"), ("b", "bought"), ("h", "hits"))])
    return whole.select(F.lit(method).alias("method"), "*", F.try_divide("hits", "recommended").alias("precision"),
                        F.try_divide("hits", "bought").alias("recall"))


def compare_methods(run: ScoringRun, until: dt.date, length: int = 30) -> DataFrame:
    """One row per scoring method, judged on the purchases from the run date to ``until``."""
    bought = run.keep(newly_bought(run, until))
    return reduce(DataFrame.unionByName, [hit_rates(getattr(run, m), bought, m, length) for m in METHODS])
