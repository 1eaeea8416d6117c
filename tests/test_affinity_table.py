"""The affinity table: rolled forward it equals a full build, and filled it equals each month's own run."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartwise.config import RunConfig
from cartwise.operators import shoppers as shop
from cartwise.plans import affinity_table, jobs
from cartwise.plans.run import ScoringRun
from cartwise.sources import files


def as_dict(df):
    rows = [r.asDict() for r in df.collect()]
    found = {(r["member"], r["card"], r["created"], r["subcat"]): r["affinity"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolled_days_equal_a_full_build(spark, data_root, folder):
    data_dir, table = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="cartwise-affinity-")
    cfg = RunConfig()
    for back in (40, 3, 1):  # a first build, then gaps of any length
        run = ScoringRun(spark, data_dir, replace(cfg, run_date=cfg.run_date - dt.timedelta(days=back)))
        affinity_table.refresh_affinity(run, table)
    rolled = as_dict(jobs.refresh_member_affinity(spark, data_dir, table))
    whole = as_dict(ScoringRun(spark, data_dir).member_subcat_affinity)
    assert rolled.keys() == whole.keys() and whole
    assert max(abs(rolled[k] - whole[k]) for k in whole) < 1e-10


def test_a_day_reads_only_the_sales_that_moved(spark, small_dir, monkeypatch):
    read, real = [], affinity_table.visits_between
    monkeypatch.setattr(affinity_table, "visits_between", lambda run, start, end, shoppers, members=None: read.append(
        (start, end, members is None)) or real(run, start, end, shoppers, members))
    jobs.refresh_member_affinity(spark, small_dir, tempfile.mkdtemp(prefix="cartwise-affinity-"))
    day = dt.date(2026, 7, 1)
    assert read[1:3] == [(day, day, True), (dt.date(2025, 7, 1), dt.date(2025, 7, 1), True)]
    assert all(not everyone for _, _, everyone in read[3:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_filled_month_equals_a_run_of_its_own(spark, data_root, folder):
    data_dir, table = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="cartwise-affinity-")
    filled = jobs.backfill_member_affinity(spark, data_dir, table)
    months = files.partition_values(spark, table, "run_date")
    assert len(months) == 12 and (months[0], months[-1]) == ("2025-08-01", "2026-07-01")
    for month in (months[3], months[-1]):
        run = ScoringRun(spark, data_dir, RunConfig(run_date=dt.date.fromisoformat(month)))
        then = run.t.memberships.where(F.lit(run.cfg.as_of).between(F.col("snapshot_begin"), F.col("snapshot_end")))
        run.eligible_primary_cards = shop.eligible_primary_cards(
            then.withColumn("current_flag", F.lit("Y")), run.t.cards, run.cfg.obsolete_cutoff)
        assert as_dict(filled.where(F.col("run_date") == month)) == as_dict(run.member_subcat_affinity)
    before = filled.where("run_date = '2026-07-01'").count()
    affinity_table.backfill_affinity(ScoringRun(spark, data_dir), [dt.date(2026, 7, 1)], table)
    assert spark.read.parquet(table).where("run_date = '2026-07-01'").count() == before
    assert len(files.partition_values(spark, table, "run_date")) == 12
