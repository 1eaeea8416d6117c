"""Sources and sinks: round trips through fresh temporary folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.config import RunConfig
from cartwise.operators import similarity as sim
from cartwise.plans import jobs
from cartwise.sources import files
from cartwise.sources.tables import SCHEMAS, read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwise-io-")


def test_ingest_delimited_quarantines_bad_lines(spark, scratch):
    sep = files.CTRL_A
    good = [
        sep.join(["1", "3", "100", "", "7", "1", "4", "30", "9.5", "2.0", "4.75", "", "2026-06-01"]),
        sep.join(["2", "3", "101", "5", "8", "2", "4", "31", "1.5", "1.0", "1.5", "1.0", "2026-06-02"]),
    ]
    # Made-up malformed lines for the test: a missing field and letters in a number field.
    bad = [sep.join(["3", "3", "102", "", "7", "1", "4", "30", "9.5", "2.0", "4.75", "2026-06-01"]),
           sep.join(["4", "3", "103", "", "7", "1", "4", "30", "9.5", "abc", "4.75", "", "2026-06-01"])]
    src = os.path.join(scratch, "export")
    spark.createDataFrame([(x,) for x in good + bad + good[:1]], "value string").coalesce(1).write.text(src)
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        out = files.ingest_delimited(spark, src, SCHEMAS["store_sales"], table, quarantine)
        assert out.count() == 3
    first = out.where("visit = 1").collect()
    assert len(first) == 2 and first[0]["household"] is None and first[0]["sale_date"] == dt.date(2026, 6, 1)
    assert sorted(r.value for r in spark.read.text(quarantine).collect()) == sorted(bad)


@pytest.mark.parametrize("sep", [files.CTRL_A, "|", "\\", "ab"])
def test_delimited_lines_are_split_once(spark, sep):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("day", T.DateType())])
    # Made-up lines for the test; the third lacks a field and the fourth has letters for a number.
    fields = [("1", " x ", "2026-06-01"), ("", "", ""), ("2", "y"), ("z", "y", "")]
    parsed = files.parse_delimited(spark.createDataFrame([(sep.join(f),) for f in fields], "value string"), schema, sep)
    good = parsed.where("_ok").select("n", "text", "day")
    assert sorted(map(tuple, good.collect()), key=str) == [(1, " x ", dt.date(2026, 6, 1)), (None, None, None)]
    for df in (good, parsed.where("not _ok").select("value")):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1


def test_flat_feed_round_trip_keeps_null_dates(spark, scratch):
    schema = T.StructType([T.StructField("member", T.LongType()), T.StructField("created", T.DateType()),
                           T.StructField("subcat", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = [(1, dt.date(2001, 2, 3), "0430", 0.3), (2, None, "1205", 1.0000000000000002e-05)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "feed")
    files.write_delimited(df, path)
    files.write_delimited(df, path)
    back = files.read_delimited_output(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert any(n.endswith(".gz") for n in os.listdir(path))


def test_publish_partition_replaces_only_its_partition(spark, scratch):
    path = os.path.join(scratch, "affinity")
    a = spark.createDataFrame([(1, 0.5)], "member bigint, decile double")
    b = spark.createDataFrame([(2, 0.7), (3, 0.1)], "member bigint, decile double")
    files.publish_partition(a, path, "run_date", "2026-07-01")
    files.publish_partition(b, path, "run_date", "2026-07-02")
    again = files.publish_partition(b, path, "run_date", "2026-07-02")
    assert again.count() == 2
    schema = "member bigint, decile double, run_date string"
    assert spark.read.schema(schema).parquet(path).count() == 3


def test_latest_snapshot_with_and_without_manifest(spark, small_dir):
    items = read_table(spark, small_dir, "item_master")
    newest = files.read_latest_snapshot(items, "ds", "item_master")
    assert {r.ds for r in newest.select("ds").distinct().collect()} == {dt.date(2026, 6, 30)}
    manifest = spark.createDataFrame([("item_master", "ds", "2026-05-31"), ("club_stock", "ds", "2026-06-23")],
                                     "table_name string, partition_column string, partition_value string")
    named = files.read_latest_snapshot(items, "ds", "item_master", manifest)
    assert named.count() == items.where(F.col("ds") == "2026-05-31").count()
    none = spark.createDataFrame([("item_master", "ds", "2020-01-01")], manifest.schema)
    assert files.read_latest_snapshot(items, "ds", "item_master", none).count() == 0


def test_empty_similarity_slice_fails(spark, small_dir):
    edges = read_table(spark, small_dir, "subcat_similarity")
    with pytest.raises(sim.EmptySliceError):
        sim.similarity_slice(edges, dt.date(1999, 1, 1))


def test_refresh_side_inputs_skips_present_outputs(spark, small_dir, scratch):
    out = os.path.join(scratch, "side")
    first = sorted(r.target for r in jobs.refresh_side_inputs(spark, small_dir, out).collect())
    marker = os.path.join(out, "weekday_profile", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = sorted(r.target for r in jobs.refresh_side_inputs(spark, small_dir, out).collect())
    assert first == second and os.path.getmtime(marker) == stamp
    assert sorted(name for name in os.listdir(out) if name != "_replaced") == ["item_taxonomy", "monthly_subcat_profile", "similarity_slice",
                                       "target_vocabulary", "weekday_profile"]


def test_prepare_shoppers_and_stock_writes_every_dimension(spark, small_dir, scratch):
    out = os.path.join(scratch, "dims")
    best = sorted(jobs.prepare_shoppers_and_stock(spark, small_dir, out).collect())
    again = sorted(jobs.prepare_shoppers_and_stock(spark, small_dir, out).collect())
    assert best == again and best
    assert sorted(name for name in os.listdir(out) if name != "_replaced") == ["card_directory", "club_availability", "item_catalog", "member_directory",
                                       "preference_lists", "rank_club_items"]


def test_config_windows():
    cfg = RunConfig()
    assert (cfg.as_of, cfg.train_start, cfg.obsolete_cutoff) == (
        dt.date(2026, 7, 1), dt.date(2025, 7, 2), dt.date(2026, 6, 29))
    assert cfg.same_period == (dt.date(2024, 7, 1), dt.date(2024, 7, 31))
    assert cfg.season_window == (dt.date(2025, 6, 6), dt.date(2026, 6, 1))
    assert cfg.item_season_month == dt.date(2025, 7, 1) and cfg.target_month == 7
    leap = RunConfig(run_date=dt.date(2016, 2, 29))
    assert leap.train_start == dt.date(2015, 2, 28)


def test_filter_volume_fails_when_nothing_survives_the_window(spark, small_dir):
    from cartwise.operators import sales

    store = read_table(spark, small_dir, "store_sales")
    online = read_table(spark, small_dir, "online_sales")
    taxonomy = sales.item_taxonomy(read_table(spark, small_dir, "item_master"), dt.date(2026, 6, 30))
    ok = sales.filter_volume(store, online, taxonomy, dt.date(2025, 7, 2), dt.date(2026, 7, 1)).collect()
    assert {r.channel for r in ok} == {"store", "online"}
    assert all(r.read_rows >= r.cleaned >= r.reclassified >= r.in_window for r in ok)
    with pytest.raises(sales.EmptyWindowError, match="no sales line survives"):
        sales.filter_volume(store, online, taxonomy, dt.date(1990, 1, 1), dt.date(1990, 1, 2))
