"""What changed in a feed since the day before, and how well new purchases are foreseen."""

import math
import os
import tempfile
from dataclasses import replace

import pytest

from cartwise.config import RunConfig
from cartwise.operators import feeds, shoppers
from cartwise.plans import daily, jobs
from cartwise.plans.run import ScoringRun

FEED = "member bigint, rank int, item bigint"


def test_changes_between_two_feeds(spark):
    today = [(1, 1, 10), (1, 2, 11), (2, 1, 10), (2, 2, 12), (3, 1, 5), (5, 1, 8), (5, 2, 9)]
    yesterday = [(1, 1, 10), (1, 2, 11), (2, 1, 11), (2, 2, 10), (2, 3, 13), (4, 1, 5), (5, 1, 9), (5, 2, 8)]
    now, was = spark.createDataFrame(today, FEED), spark.createDataFrame(yesterday, FEED)
    assert sorted(map(tuple, feeds.feed_changes(now, was).collect())) == [
        (2, "replace", 1, 2, 1), (3, "add", 1, 0, 0), (4, "remove", 0, 1, 0), (5, "replace", 0, 0, 2)]
    assert feeds.feed_changes(now, now).count() == feeds.feed_changes(now.limit(0), was.limit(0)).count() == 0


def lists(feed):
    found = {}
    for r in feed.orderBy("member", "rank").collect():
        found.setdefault(r.member, []).append(r.item)
    return found


def test_published_changes_lead_from_yesterdays_feed_to_todays(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="cartwise-changes-")
    changes = {r.member: r.action for r in jobs.publish_feed_changes(spark, odd_dir, base).collect()}
    feed, cfg = spark.read.parquet(f"{base}/feed"), RunConfig()
    today, store = (lists(feed.where(f"run_date = '{day}'")) for day in (cfg.run_date, cfg.as_of))
    assert changes and store != today
    for gone in spark.read.text(f"{base}/removed").collect():
        assert changes[int(gone.value)] == "remove"
        del store[int(gone.value)]
    for doc in spark.read.schema(feeds.MEMBER_DOCUMENT).json(f"{base}/documents").collect():
        assert changes[int(doc.membershipNumber)] == ("replace" if int(doc.membershipNumber) in store else "add")
        store[int(doc.membershipNumber)] = [r.mdsFamId for r in doc.recoItems]
    assert store == today


def test_two_days_read_the_sales_once_and_see_their_own_visits(spark, small_dir, monkeypatch):
    passes, visits = [], shoppers.distinct_visits
    monkeypatch.setattr(shoppers, "distinct_visits", lambda *args: passes.append(1) or visits(*args))
    cfg = RunConfig()
    days = [cfg, replace(cfg, run_date=cfg.as_of)]
    with ScoringRun(spark, small_dir, days[0]) as last, ScoringRun(spark, small_dir, days[1]) as before:
        daily.share_visits([last, before])
        for run, day in zip((last, before), days):
            with ScoringRun(spark, small_dir, day) as alone:
                for name in ("subcat_visits", "reminder_visits"):
                    own, shared = (getattr(each, name) for each in (alone, run))
                    assert own.count() == shared.count() > 0
                    assert own.exceptAll(shared).count() == 0
    passes.clear()
    jobs.publish_feed_changes(spark, small_dir, tempfile.mkdtemp(prefix="cartwise-changes-"))
    assert len(passes) == 1


@pytest.fixture(scope="module")
def foreseen(spark, mid_dir):
    return jobs.predict_new_purchases(spark, mid_dir).toPandas()


def test_chances_beat_the_overall_share_and_the_scores(foreseen):
    bought, share = foreseen["bought"], foreseen["bought"].mean()
    chance = foreseen["probability"]
    assert chance.between(0, 1, inclusive="neither").all() and bought.sum() >= 100
    happened = chance.where(bought, 1 - chance)
    assert -happened.map(math.log).mean() < -(share * math.log(share) + (1 - share) * math.log(1 - share)) - 0.003
    rank = {name: foreseen[name].rank()[bought].mean() for name in ("probability", "score")}
    assert rank["probability"] > rank["score"]


def test_chances_do_not_see_the_month_they_foresee(spark, mid_dir, foreseen):
    cut = tempfile.mkdtemp(prefix="cartwise-cut-")
    for name in os.listdir(mid_dir):
        if name in ("store_sales.parquet", "online_sales.parquet"):
            spark.read.parquet(f"{mid_dir}/{name}").where("sale_date < '2026-06-01'").write.parquet(f"{cut}/{name}")
        else:
            os.symlink(f"{mid_dir}/{name}", f"{cut}/{name}")
    blind = jobs.predict_new_purchases(spark, cut).toPandas()
    assert not blind["bought"].any()
    both = foreseen.merge(blind, on=["member", "card", "created", "subcat"], suffixes=("", "_blind"))
    assert len(both) == len(blind) == len(foreseen)
    assert (both["probability"] - both["probability_blind"]).abs().max() < 1e-9
