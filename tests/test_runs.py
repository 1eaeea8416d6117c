"""What a run leaves behind, does once, and keeps in place; and the documents it publishes."""

import datetime as dt
import json
import os
import random
import re
import subprocess
import sys
import tempfile
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwise.config import RunConfig
from cartwise.operators import baskets, feeds
from cartwise.operators import inspection as insp
from cartwise.operators import scoring as sc
from cartwise.operators import seasonality as season
from cartwise.operators import shoppers as shop
from cartwise.plans import daily, jobs
from cartwise.plans.run import ScoringRun, cached_property
from cartwise.sources import files

U = "member bigint, card int, created date"
D = dt.date


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwise-runs-")


# Between sessions ---------------------------------------------------------------

SESSION = """
import os, sys
from pyspark.sql import SparkSession
from cartwise.plans import jobs
from cartwise.sources import files
root, data, other = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.checkpoint.dir", root).config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate())
os.chdir(other)
assert files.job_dir(spark, "j", "hdfs://host/data") == files.job_dir(spark, "j", "hdfs://host/data/")
table = files.job_dir(spark, "item_affinity", data)
if not os.path.exists(table):
    earlier = spark.createDataFrame([(1, 1, None, 5, 0.5)], "member bigint, card int, created date, item bigint, decile double")
    files.publish_partition(earlier, table, "run_date", "2026-07-01")
jobs.publish_item_affinity_partition(spark, data)
visits = jobs.stream_daily_visits(spark, data).count()
batches = len([n for n in os.listdir(files.job_dir(spark, "stream_daily_visits", data) + "/checkpoint/commits") if n.isdigit()])
print("RESULT", table, files.job_dir(spark, "j", "hdfs://host/data"), sorted(n for n in os.listdir(table) if "=" in n), visits, batches)
"""


def test_outputs_and_streams_go_on_in_a_new_session(small_dir, scratch):
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = []
    for folder in (home, scratch):  # from another working directory the second time
        run = subprocess.run([sys.executable, "-c", SESSION, f"{scratch}/shared", small_dir, folder], capture_output=True,
                             text=True, env=os.environ | {"PYTHONPATH": home}, timeout=600)
        said.append([line for line in run.stdout.splitlines() if line.startswith("RESULT")] or run.stderr[-2000:])
    assert said[0] == said[1]
    assert "['run_date=2026-07-01', 'run_date=2026-07-02']" in said[0][0]


# Stages --------------------------------------------------------------------------

def test_both_feeds_share_the_visits_and_a_closed_run_leaves_nothing(spark, small_dir, monkeypatch):
    counted = []
    for module, name in ((shop, "distinct_visits"), (daily.feeds, "assign_club_item")):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, real=real, name=name, **k: counted.append((name, a)) or real(*a, **k))
    with ScoringRun(spark, small_dir) as run:
        assert run.member_feed_rows.count() and run.cardholder_feed_rows.count()
        folder = run.stages.folder.removeprefix("file:")
        assert os.path.isdir(folder)
        best = [a[2] for name, a in counted if name == "assign_club_item"]
    assert [name for name, _ in counted].count("distinct_visits") == 1
    assert len(best) == 2 and best[0] is best[1]
    assert not os.path.exists(folder)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_edges_in_parts_give_the_same_scores_and_keep_the_fan_out_in_place(spark, small_dir):
    whole = ScoringRun(spark, small_dir)
    edges = whole.similarity_slice.count()
    parts = ScoringRun(spark, small_dir, RunConfig(broadcast_row_limit=edges // 3))
    assert len(parts.scoring_edges) >= 3 and len(whole.scoring_edges) == 1
    for stage in ("subcat_member_scores", "score_weighted_mean", "keep_purchased", "item_member_scores"):
        assert sorted(getattr(parts, stage).collect(), key=str) == sorted(getattr(whole, stage).collect(), key=str), stage


def test_scores_are_found_without_sorting_the_fan_out(spark, small_dir):
    run = ScoringRun(spark, small_dir)
    plan = plan_of(run.subcat_member_scores)
    # Windows rank the edges, not what they fan out to; score and anchor come from one aggregate that can spill.
    assert "windowspecdefinition(member" not in plan and "ShuffledHashJoin" not in plan and "SortAggregate" not in plan
    # Histories are dealt out by membership alone, and what they fan out to isn't dealt again.
    dealt = re.findall(r"Exchange hashpartitioning\((member[^)]*)\)", plan)
    assert dealt and all(keys.count("#") == 1 for keys in dealt)
    items = plan_of(run.item_member_scores)
    assert not [line for line in items.splitlines() if "Exchange hashpartitioning(target" in line]
    lines = plan_of(run.reclassify_sales.groupBy("channel").count())
    assert not [line for line in lines.splitlines() if "Exchange hashpartitioning(item" in line]


def test_winning_anchor_of_equal_candidates_is_the_smallest(spark):
    deciles = spark.createDataFrame([(1, 1, None, a, 0.5) for a in "CAB"], f"{U}, subcat string, decile double")
    edges = spark.createDataFrame([(a, "T", 0.4) for a in "CAB"] + [("C", "S", 0.4)], "anchor string, target string, sim double")
    factors = spark.createDataFrame([("T", 1.0)], "target string, factor double")
    got = {r.subcat: (r.score, r.anchor) for r in sc.subcat_scores(deciles, edges, factors, 0.0).collect()}
    assert got == {"T": (0.2, "A"), "S": (0.2, "C")}


# A whole day ------------------------------------------------------------------------

def test_a_day_goes_on_after_a_failed_branch(spark, small_dir, scratch, monkeypatch):
    real = feeds.nest_cardholder_feed
    monkeypatch.setattr(feeds, "nest_cardholder_feed", lambda rows: 1 / 0)
    with pytest.raises(ExceptionGroup):
        jobs.daily_recommendation_run(spark, small_dir, scratch)
    feed = os.path.join(scratch, "member_feed", "_SUCCESS")
    stamp = os.path.getmtime(feed)
    monkeypatch.setattr(feeds, "nest_cardholder_feed", real)
    records = {r.output: r.records for r in jobs.daily_recommendation_run(spark, small_dir, scratch).collect()}
    assert os.path.getmtime(feed) == stamp
    run = ScoringRun(spark, small_dir)
    assert records == {
        "catalog": run.item_catalog.count(), "club_items": run.best_available_item.count(),
        "member_scores": run.adjusted_subcat_member_scores.count(),
        "cardholder_scores": run.adjusted_subcat_cardholder_scores.count(),
        "member_feed": run.member_feed_rows.select("member").distinct().count(),
        "cardholder_feed": run.cardholder_feed_rows.select("member").distinct().count(),
        "flat_feed": run.active_member_scores.count()}


def test_branches_run_side_by_side_and_all_end(spark):
    meet, pools = threading.Barrier(2, timeout=60), []

    def branch(fails):
        def work():
            meet.wait()  # passes only if the other branch is running too
            pools.append(spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
            assert spark.range(10).count() == 10 + fails
        return work

    with pytest.raises(ExceptionGroup) as caught:
        daily.side_by_side(spark, {"a": branch(0), "b": branch(1)})
    assert sorted(pools) == ["a", "b"] and len(caught.value.exceptions) == 1


def test_a_stage_that_two_branches_ask_for_is_built_once(spark, small_dir):
    class Run(ScoringRun):
        built = 0

        @cached_property
        def slow(self):
            time.sleep(0.2)
            self.built += 1
            return self.built

    run = Run(spark, small_dir)
    with ThreadPoolExecutor(4) as threads:
        assert {*threads.map(lambda _: run.slow, range(4))} == {1}


# Published documents ----------------------------------------------------------------

def test_documents_carry_plain_numbers_in_rank_order(spark, scratch):
    days = ", ".join(f"{d} double" for d in season.WEEKDAYS)
    rows = [(70, card, D(2001, 2, 3), rank, item, f"ITEM {item}", 4, 30, 9, product, 1 / rank, *[1 / 7] * 7)
            for card, rank, item, product in ((2, 1, 12, "P12"), (1, 2, 11, None), (1, 1, 10, "P10"))]
    table = spark.createDataFrame(rows, f"{U}, rank int, item bigint, description string, category int, subcategory int, "
                                        f"shelf_number bigint, product_id string, score double, {days}")
    files.write_json_feed(feeds.nest_cardholder_feed(table), f"{scratch}/cards")
    files.write_json_feed(feeds.nest_member_feed(table.where("card = 1")), f"{scratch}/members")
    card = json.loads(spark.read.text(f"{scratch}/cards").first()[0])
    assert card["membershipNumber"] == "70" and [c["cardHolder"] for c in card["cardholders"]] == ["1", "2"]
    member = json.loads(spark.read.text(f"{scratch}/members").first()[0])
    assert member["membershipNumber"] == "70"
    assert [r["mdsFamId"] for r in member["recoItems"]] == [10, 11]
    assert member["recoItems"][1]["productId"] is None and "productId" in member["recoItems"][1]
    found = insp.sample_members(files.read_json(spark, f"{scratch}/members", feeds.nest_member_feed(table).schema),
                                spark.createDataFrame([(70,), (71,)], "member bigint"), "membershipNumber")
    assert found.count() == 1


@pytest.mark.parametrize("name,rows", [
    ("recommend_subcat_members", "member_feed_rows"), ("recommend_subcat_cardholders", "cardholder_feed_rows"),
    ("recommend_item_members", "item_feed_rows"), ("recommend_item_cardholders", "item_cardholder_feed_rows")])
def test_published_feeds_hold_every_row_in_order(spark, small_dir, scratch, name, rows):
    docs = getattr(jobs, name)(spark, small_dir, scratch)
    got = {}
    for doc in docs.collect():
        holders = doc["cardholders"] if "cardholders" in docs.columns else [{"cardHolder": None, "recoItems": doc["recoItems"]}]
        for h in holders:
            got[doc["membershipNumber"], h["cardHolder"]] = [(r["mdsFamId"], r["productId"]) for r in h["recoItems"]]
    want = {}
    for r in getattr(jobs, rows)(spark, small_dir).orderBy("rank").collect():
        holder = str(r.card) if "cardholder" in name else None
        want.setdefault((str(r.member), holder), []).append((r.item, r.product_id))
    assert got == want and got


# Small rules ------------------------------------------------------------------------

def test_delimited_text_keeps_its_spaces(spark, scratch):
    df = spark.createDataFrame([("  lead and trail  ",)], "note string")
    files.write_delimited(df, scratch + "/text")
    assert spark.read.text(scratch + "/text").first()[0] == "  lead and trail  "


def test_an_output_stays_readable_until_the_next_is_complete(spark, scratch):
    path = scratch + "/out"
    files.replace_output(spark.range(3), path)

    def killed(new):
        spark.range(5).write.parquet(new)
        assert spark.read.parquet(path).count() == 3
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        files.put_in_place(spark, path, killed)
    assert spark.read.parquet(path).count() == 3 and os.listdir(scratch) == ["out"]
    files.replace_output(spark.read.parquet(path).limit(2), path)  # a table can even replace itself
    assert spark.read.parquet(path).count() == 2 and len(os.listdir(scratch)) == 2


def test_an_empty_rerun_empties_its_partition(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "member bigint")
    for day in ("2026-07-01", "2026-07-02"):
        files.publish_partition(rows, scratch + "/t", "run_date", day)
    assert files.publish_partition(rows.limit(0), scratch + "/t", "run_date", "2026-07-02").count() == 0
    assert spark.read.schema("member bigint, run_date string").parquet(scratch + "/t").count() == 2


def test_an_item_without_valid_days_has_a_row_of_zeros(spark):
    factors = spark.createDataFrame([(5, 9, 1.4), (5, 0, 3.5)], "item bigint, day int, factor double")
    assert [tuple(r) for r in season.weekday_profile(factors).collect()] == [(5, *[0.0] * 7)]


def test_order_statistics_equal_the_sorted_values(spark):
    rng = random.Random(1)
    for values in ([3.0], [2.0] * 50, [1.0] * 40 + [2.0] * 41, [rng.choice([0.1, rng.random()]) for _ in range(3000)]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for at in {0, len(values) // 2, len(values) - 1}:
            assert insp.value_at(df, at, accuracy=20) == sorted(values)[at]


def test_quartiles_share_their_passes(spark, scratch):
    rng, kept = random.Random(2), []

    def keep(df):
        kept.append(f"{scratch}/{len(kept)}")
        df.write.parquet(kept[-1])
        return spark.read.parquet(kept[-1])

    for values in ([rng.choice([0.3, rng.random(), rng.random() / 9]) for _ in range(4001)], [0.5] * 999 + [0.7] * 1001):
        positions = [0, 999, 1000, 1001, 1500, len(values) - 1]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        assert insp.values_at(df, positions, len(values), keep, accuracy=100) == [sorted(values)[at] for at in positions]
    assert len(kept) == 2
    assert spark.read.parquet(kept[0]).count() < 4001 / 2


def test_similarity_and_calendar_factors_of_small_baskets(spark):
    rows = [("item", k, f"b{i}", D(2026, 5, 3 + i % 2)) for k, held in (("A", range(4)), ("B", range(1, 10))) for i in held]
    keys = spark.createDataFrame(rows, "grain string, key string, basket string, sale_date date")
    got = {(r.anchor, r.target): (r.raw, r.cosine) for r in baskets.basket_similarity(keys).collect()}
    assert got == {("A", "B"): (3, 0.5), ("B", "A"): (3, 0.5)}
    factors = {(r.calendar, r.key, r.period): r.factor for r in baskets.calendar_factors(keys).collect()}
    assert factors[("month", "A", 5)] == 12 and factors[("weekday", "A", 1)] == factors[("weekday", "A", 2)] == 3.5
