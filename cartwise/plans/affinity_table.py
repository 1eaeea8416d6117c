"""The membership affinity table: kept up from day to day, and filled for run dates that were missed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.config import shift_years
from cartwise.functions.columns import SHOPPER, from_units, weight_units
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import affinity as aff
from cartwise.operators import sales
from cartwise.operators import shoppers as shop
from cartwise.plans.run import ScoringRun
from cartwise.sources import files

AFFINITY = "member long, card int, created date, subcat string, affinity double, visits long, run_date string"


def visits_between(run: ScoringRun, start: dt.date, end: dt.date, shoppers: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Visits from ``start`` to ``end`` of ``shoppers`` (of ``members`` only, if given); the scan reads these days alone."""
    lines = sales.training_sales_subcat(run.reclassify_sales, start, end)
    if members is not None:
        lines = lines.join(broadcast_if_small(members, run.cfg.broadcast_row_limit), "member", "left_semi")
    return shop.attribute_to_membership(shop.distinct_visits(lines, "subcat"), shoppers, "subcat")


def counted_affinity(run: ScoringRun, visits: DataFrame) -> DataFrame:
    none = run.spark.createDataFrame([], AFFINITY).drop("run_date")
    return aff.roll_affinity(none, visits, visits.limit(0), "subcat", 0, run.cfg.as_of, run.cfg.tau_days)


def refresh_affinity(run: ScoringRun, table: str) -> DataFrame:
    """Write the run date's partition of the affinity table from the latest earlier one, and return it.

    Only the days that entered or left the training window are read from the
    sales.  Memberships that weren't eligible then, or had another primary card
    or creation date, are computed from the whole window; those that aren't
    eligible any more are dropped.  Without an earlier partition everything is
    computed; so it is with a new catalog snapshot, which may move items to other
    codes.  Sales that arrive late for a day that was counted before aren't seen;
    a new table counts them.

    The folder ``table`` has ``affinity`` and ``shoppers`` by run date, for each catalog.
    """
    cfg, day = run.cfg, run.cfg.run_date.isoformat()
    table = f"{table}/catalog-{cfg.catalog_ds}"
    shoppers = run.keep(run.member_directory.select(*SHOPPER))
    past = files.partition_values(run.spark, f"{table}/affinity", "run_date")
    last = max((d for d in past if d < day), default=None)
    if last is None:
        rows = counted_affinity(run, visits_between(run, cfg.train_start, cfg.as_of, shoppers))
    else:
        then = replace(cfg, run_date=dt.date.fromisoformat(last))
        known = run.spark.read.parquet(f"{table}/shoppers/run_date={last}")
        same = run.keep(shoppers.join(known.withColumnRenamed("member", "_m"), (F.col("member") == F.col("_m")) & (
            shoppers["card"] == known["card"]) & shoppers["created"].eqNullSafe(known["created"]), "left_semi"))
        before = run.spark.read.parquet(f"{table}/affinity/run_date={last}").join(same.select("member"), "member", "left_semi")
        entered = visits_between(run, max(then.as_of + dt.timedelta(days=1), cfg.train_start), cfg.as_of, same)
        left = visits_between(run, then.train_start, min(cfg.train_start - dt.timedelta(days=1), then.as_of), same)
        rows = aff.roll_affinity(before, entered, left, "subcat", (cfg.as_of - then.as_of).days, cfg.as_of, cfg.tau_days)
        new = run.keep(shoppers.join(same, "member", "left_anti"))
        # A membership that began since then has no visits before, so mostly nothing older is read.
        first = new.agg(F.min("created")).first()[0]
        if first is not None:
            start = max(first, cfg.train_start)
            rows = rows.unionByName(counted_affinity(run, visits_between(run, start, cfg.as_of, new, new.select("member"))))
    files.publish_partition(shoppers, f"{table}/shoppers", "run_date", day)
    return files.publish_partition(rows, f"{table}/affinity", "run_date", day)


def shoppers_as_of(run: ScoringRun, day: dt.date, cutoff: dt.date) -> DataFrame:
    """The shopper key of each membership that was eligible in its snapshot of ``day``."""
    then = run.t.memberships.where(F.lit(day).between(F.col("snapshot_begin"), F.col("snapshot_end")))
    eligible = shop.eligible_primary_cards(then.withColumn("current_flag", F.lit("Y")), run.t.cards, cutoff, run.cfg.active_statuses)
    return shop.member_directory(eligible).select(*SHOPPER)


def backfill_affinity(run: ScoringRun, run_dates: Sequence[dt.date], table: str) -> DataFrame:
    """Write one partition of ``table`` for each run date, with memberships as they stood then, and return them.

    A membership row counts for a run date if the day before lies in its
    snapshot.  Cards and the catalog are today's, so codes compare over time.
    The sales are read once for all run dates; partitions of other dates stay.
    """
    cfg, day = run.cfg, dt.timedelta(days=1)
    as_of = F.date_sub("run_date", 1)
    shoppers = run.keep(reduce(DataFrame.unionByName, [
        shoppers_as_of(run, date - day, replace(cfg, run_date=date).obsolete_cutoff).withColumn("run_date", F.lit(date)) for date in run_dates]))
    lines = sales.training_sales_subcat(run.reclassify_sales, shift_years(min(run_dates), -1), max(run_dates) - day)
    visits = run.keep(shop.distinct_visits(lines, "subcat"))
    credited = visits.join(shoppers.select("run_date", "member", F.col("card").alias("_card"), "created"), "member").where(
        (F.col("sale_date") >= F.col("created")) & F.col("sale_date").between(F.add_months("run_date", -12), as_of))
    once = credited.select("run_date", "member", F.col("_card").alias("card"), "created", "subcat", "sale_date", "channel").distinct()
    weight = F.exp(-F.datediff(as_of, "sale_date").cast("double") / F.lit(float(cfg.tau_days)))
    rows = run.keep(once.groupBy("run_date", *SHOPPER, "subcat").agg(F.sum(weight_units(weight)).alias("_u")).select(
        "run_date", *SHOPPER, "subcat", from_units(F.col("_u")).alias("affinity")))
    for date in run_dates:
        files.publish_partition(rows.where(F.col("run_date") == F.lit(date)).drop("run_date"), table, "run_date", date.isoformat())
    whole = run.spark.read.schema("member long, card int, created date, subcat string, affinity double, run_date date").parquet(table)
    return whole.where(F.col("run_date").isin(list(run_dates))).select("run_date", *SHOPPER, "subcat", "affinity")
