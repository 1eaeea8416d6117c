"""Laws the pipelines must keep on real tables, and the shape of their physical plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.operators import feeds
from cartwise.plans.run import RankingRun, ScoringRun


@pytest.fixture(scope="module")
def run(spark, mid_dir):
    return ScoringRun(spark, mid_dir)


def test_member_feed_laws(run):
    feed = run.member_feed_rows
    assert feed.count() > 0
    per_cat = feed.groupBy("member", "card", "created", "category").count().agg(F.max("count")).first()[0]
    per_shopper = feed.groupBy("member", "card", "created").count().agg(F.max("count")).first()[0]
    assert per_cat <= 3 and per_shopper <= 30
    home = run.member_directory.select("member", "card", "created", F.col("home_club").alias("club"))
    placed = feed.join(home, ["member", "card", "created"]).join(run.club_availability, ["item", "club"], "left_anti")
    assert placed.count() == 0


def test_no_bought_code_is_recommended(run):
    bought = run.member_subcat_affinity.select("member", "card", "created", "subcat")
    assert run.subcat_member_scores.join(bought, ["member", "card", "created", "subcat"]).count() == 0
    assert run.subcat_member_scores.where("score <= 0").count() == 0


def test_scaled_maximum_is_the_ceiling(run):
    top = run.adjusted_subcat_member_scores.agg(F.max("score")).first()[0]
    assert top == pytest.approx(0.3)


def test_deciles_are_monotone_within_a_key(run):
    d = run.member_subcat_affinity.join(run.member_subcat_deciles, ["member", "card", "created", "subcat"])
    w = Window.partitionBy("subcat").orderBy("affinity")
    prev = d.withColumn("_prev", F.lag("decile").over(w))
    assert prev.where(F.col("decile") < F.col("_prev")).count() == 0
    assert d.where(~F.col("decile").between(0.1, 1.0)).count() == 0


def test_scores_do_not_depend_on_partitioning(spark, mid_dir):
    def scores(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(ScoringRun(spark, mid_dir).subcat_member_scores.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert scores(3) == scores(13)


def test_a_ranking_run_has_the_same_scores_without_anchors(spark, small_dir):
    ranking, full = RankingRun(spark, small_dir), ScoringRun(spark, small_dir)
    for method in ("subcat_member_scores", "score_max", "score_idf_max"):
        scores = getattr(ranking, method)
        assert "anchor" not in scores.columns
        rounded = [df.select("member", "card", "created", "subcat", F.round("score", 12)).collect()
                   for df in (scores, getattr(full, method))]
        assert rounded[0] and sorted(rounded[0], key=str) == sorted(rounded[1], key=str)


def test_weighted_means_do_not_depend_on_partitioning(spark, mid_dir):
    run = ScoringRun(spark, mid_dir)
    first = sorted(run.score_weighted_mean.collect(), key=str)
    again = ScoringRun(spark, mid_dir)
    again.member_subcat_deciles = run.member_subcat_deciles.repartition(13, "subcat")
    assert first and first == sorted(again.score_weighted_mean.collect(), key=str)
    assert "decimal" not in run.score_weighted_mean._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("stage", [
    "member_subcat_affinity", "subcat_member_scores", "adjusted_subcat_member_scores", "member_feed_rows",
    "cardholder_feed_rows", "item_member_scores", "preference_lists", "best_available_item",
])
def test_plans_stay_in_the_jvm_without_cartesian_products(run, stage):
    plan = getattr(run, stage)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    lines = plan.splitlines()
    windows = [line for line in lines if line.strip().lstrip("+- :").startswith("Window [")]
    assert not [w for w in windows if "], [], [" in w], "unpartitioned window"
    # A global value (the score ceiling, a count) may gather into one task only as one partial row per task.
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    for i in gathers:
        below = lines[i + 1].strip().lstrip("+- :")
        assert below.startswith("HashAggregate(keys=[]") and "partial_" in below, below


def test_documents_are_nested_where_the_feed_rows_are(run):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    for rows, nest in ((run.member_feed_rows, feeds.nest_member_feed), (run.cardholder_feed_rows, feeds.nest_cardholder_feed)):
        assert shuffles(nest(rows)) == shuffles(rows)


def test_a_shortlist_moves_to_the_feed_without_another_shuffle(run):
    assigned = feeds.assign_club_item(run.shortlist, run.card_directory, run.best_available_item)
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(member#\w+, card#\w+, created#\w+, \d", plan)


def test_sales_scan_pushes_filters_and_prunes_columns(run):
    plan = run.training_sales_subcat._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "store_sales" in line]
    assert scans and "PushedFilters: [IsNotNull(qty), IsNotNull(amount)" in scans[0]
    assert "unit_cost" not in scans[0].split("ReadSchema")[1]
