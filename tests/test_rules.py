"""Hand-worked cases for the business rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.config import RunConfig
from cartwise.functions import sizing
from cartwise.operators import assortment as asm
from cartwise.operators import scoring as sc
from cartwise.operators import shoppers as shop
from cartwise.operators import similarity as sim
from cartwise.sources.tables import read_table

CFG = RunConfig()
D = dt.date
U = "member bigint, card int, created date"


def edges_of(spark, rows):
    return spark.createDataFrame(rows, "anchor string, target string, sim double")


def pairs(df):
    return {(r.anchor, r.target): r.sim for r in df.collect()}


def test_rule_filtered_edges(spark):
    e = edges_of(spark, [
        ("0101", "0305", 0.8),   # damped target
        ("0305", "0101", 0.8),   # damped anchor only: unchanged
        ("3501", "0101", 0.5),   # excluded category as anchor
        ("0101", "8702", 0.5),   # excluded category as target
        ("5612", "0101", 0.5),   # excluded anchor code
        ("0101", "5612", 0.5),   # the same code stays recommendable
        ("0810", "0101", 0.4),   # allowed pet code
        ("0899", "0101", 0.4),   # pet code outside the allowed list
        ("0101", "0899", 0.4),
    ])
    damped = sim.default_damped_codes(e, CFG.damped_categories)
    got = pairs(sim.rule_filtered_edges(e, damped, CFG))
    assert got == {("0101", "0305"): pytest.approx(0.4), ("0305", "0101"): 0.8, ("0101", "5612"): 0.5,
                   ("0810", "0101"): 0.4}


def test_cross_group_block(spark):
    e = edges_of(spark, [("0810", "0815", 0.3), ("0822", "0850", 0.3), ("0810", "0812", 0.3),
                         ("0815", "0101", 0.3)])
    got = pairs(sim.block_cross_group(e, CFG.dog_codes, CFG.cat_codes))
    assert set(got) == {("0810", "0812"), ("0815", "0101")}


def test_similarity_slice_picks_one_segment_and_the_largest_repeat(spark):
    rows = [
        ("0101", "0202", 0.2, "all", "all", "overall", "1&1", CFG.similarity_ds),
        ("0101", "0202", 0.6, "all", "all", "overall", "1&1", CFG.similarity_ds),
        ("0101", "0101", 0.9, "all", "all", "overall", "1&1", CFG.similarity_ds),
        ("0101", "0303", 0.9, "west", "all", "overall", "1&1", CFG.similarity_ds),
        ("0101", "0404", 0.9, "all", "bus", "member", "1&1", CFG.similarity_ds),
        ("0101", "0505", 0.9, "all", "all", "overall", "1&0", CFG.similarity_ds),
        ("0101", "0606", 0.9, "all", "all", "overall", "1&1", D(2026, 5, 31)),
    ]
    df = spark.createDataFrame(rows, "anchor string, target string, sim double, region string, "
                                     "member_type string, level string, weights string, ds date")
    assert pairs(sim.similarity_slice(df, CFG.similarity_ds)) == {("0101", "0202"): 0.6}
    bus = sim.similarity_slice(df, CFG.similarity_ds, member_type="bus")
    assert pairs(bus) == {("0101", "0404"): 0.9}


def test_item_neighbours_keep_ties_and_drop_blocked_items(spark):
    e = spark.createDataFrame([(1, 2, 0.9), (1, 3, 0.9), (1, 4, 0.5), (7, 50, 0.99), (7, 8, 0.4), (100, 9, 0.8)],
                              "anchor bigint, target bigint, sim double")
    blocked = sim.blocked_items(e.select(F.col("anchor").alias("item")).unionByName(
        e.select(F.col("target").alias("item"))), 50)
    got = sorted((r.anchor, r.target) for r in sim.top_neighbours(sim.apply_blocklists(e, blocked, blocked), 1)
                 .collect())
    assert got == [(1, 2), (1, 3), (7, 8)]


def test_club_availability_statuses_stock_and_null_codes(spark):
    ds = CFG.stock_ds
    stock = spark.createDataFrame([
        (1, 5, "A", 2.0, ds), (2, 5, "D", 2.0, ds), (3, 5, "A", 0.0, ds), (4, 5, "S", None, ds),
        (5, 5, None, 3.0, ds), (6, 5, "O", 1.0, ds), (1, 6, "C", 1.0, D(2026, 6, 23)),
    ], "item bigint, club int, status string, on_hand double, ds date")
    items = spark.createDataFrame([(1, 1, ds), (2, 1, ds), (3, 1, ds), (4, 79, ds), (5, 1, ds), (6, None, ds)],
                                  "item bigint, category int, ds date")
    got = sorted((r.item, r.club) for r in asm.club_availability(
        stock, items, ds, ds, CFG.stock_exempt_categories).collect())
    assert got == [(1, 5), (4, 5)]


def test_card_map_is_followed_one_hop_only(spark):
    rows = spark.createDataFrame([(1, 11, None, "0101", D(2026, 1, 1), "store"),
                                  (1, 12, D(2000, 1, 1), "0101", D(2026, 1, 1), "store")],
                                 f"{U}, subcat string, sale_date date, channel string")
    card_map = spark.createDataFrame([(1, None, 12, 11), (1, D(2000, 1, 1), 13, 12), (1, None, 14, 11)],
                                     "member bigint, created date, final_card int, card int")
    got = sorted(r.card for r in shop.remap_replaced_cards(rows, card_map).collect())
    assert got == [12, 13]


def test_eligibility_rules(spark):
    m = spark.createDataFrame([
        (1, D(2000, 1, 1), D(2099, 12, 31), "A", 1, None, D(2020, 1, 1), D(9999, 12, 31), "Y", 0, "US"),
        (2, D(2000, 1, 1), D(2099, 12, 31), "A", 1, None, D(2020, 1, 1), D(9999, 12, 31), "Y", 0, "us"),
        (3, D(2000, 1, 1), D(2026, 6, 28), "A", 1, None, D(2020, 1, 1), D(9999, 12, 31), "Y", 0, None),
        (4, D(2000, 1, 1), D(2099, 12, 31), "D", 1, None, D(2020, 1, 1), D(9999, 12, 31), "Y", 0, None),
        (5, D(2000, 1, 1), D(2099, 12, 31), "P", 1, 2, D(2020, 1, 1), D(9999, 12, 31), "Y", 0, None),
        (6, D(2000, 1, 1), D(2099, 12, 31), "E", 1, None, D(2020, 1, 1), D(9999, 12, 31), "Y", 1, None),
    ], "member bigint, created date, obsolete date, status string, issuing_club int, assigned_club int, "
       "snapshot_begin date, snapshot_end date, current_flag string, business_type int, country string")
    c = spark.createDataFrame([(m, 1, "P", "A", None, "Y") for m in range(1, 7)] + [(5, 2, "S", "A", 9, "Y")],
                              "member bigint, card int, card_type string, card_status string, "
                              "preferred_club int, current_flag string")
    primary = shop.eligible_primary_cards(m, c, CFG.obsolete_cutoff)
    assert sorted((r.member, r.home_club) for r in primary.collect()) == [(1, 1), (5, 2)]
    cards = shop.card_directory(m, c, CFG.obsolete_cutoff)
    assert sorted((r.member, r.card, r.home_club) for r in cards.collect()) == [(1, 1, 1), (5, 1, 2), (5, 2, 9)]


def test_idf_options(spark):
    deciles = spark.createDataFrame([(1, 10, D(2000, 1, 1), "A", 1.0), (1, 10, D(2000, 1, 1), "B", 0.5)],
                                    f"{U}, subcat string, decile double")
    e = edges_of(spark, [("A", "C", 0.4), ("B", "C", 0.6), ("B", "D", 0.2)])
    idf = spark.createDataFrame([("A", 2.0), ("C", 0.5)], "subcat string, idf double")
    factors = spark.createDataFrame([("C", 1.0), ("D", 1.0)], "target string, factor double")
    codes = sim.slice_codes(e)
    best = {r.subcat: (r.score, r.anchor) for r in
            sc.subcat_scores(deciles, e, factors, 1e-12, method="idf_max", idf=idf).collect()}
    assert best == {"C": (pytest.approx(0.8), "A")}
    mean = {r.subcat: r.score for r in
            sc.subcat_scores(deciles, e, factors, 1e-12, method="idf_mean", idf=idf,
                             slice_code_set=codes).collect()}
    assert mean == {"C": pytest.approx(0.4)}
    by_target = {r.subcat: r.score for r in sc.subcat_scores(deciles, e, factors, 1e-12,
                                                             target_idf=idf).collect()}
    assert by_target == {"C": pytest.approx(0.2)}


def test_top_candidates_per_anchor_keeps_ties(spark):
    c = spark.createDataFrame([(1, 1, None, "A", "C", 0.5), (1, 1, None, "A", "D", 0.5), (1, 1, None, "A", "E", 0.1),
                               (1, 1, None, "B", "C", 0.2)],
                              f"{U}, anchor string, target string, v double")
    got = sorted((r.anchor, r.target) for r in sc.top_candidates_per_anchor(c, 1).collect())
    assert got == [("A", "C"), ("A", "D"), ("B", "C")]
    # Two ties share rank 1, so the next value has rank 3 and k = 2 adds nothing.
    assert sc.top_candidates_per_anchor(c, 2).count() == 3


def test_top_candidates_are_ranked_once_for_all_shoppers(spark):
    hist = spark.createDataFrame([(1, 1, None, "A", 1.0), (1, 1, None, "B", 0.5), (2, 1, D(2020, 1, 1), "A", 1.0),
                                  (2, 1, D(2020, 1, 1), "Z", 1.0), (3, 1, None, "A", 0.3)], f"{U}, anchor string, a double")
    e = edges_of(spark, [("A", "C", 0.5), ("A", "D", 0.5), ("A", "E", 0.1), ("B", "C", 0.2), ("B", "A", 0.4)])
    for k in (1, 2, 3):
        each = sc.top_candidates_per_anchor(sc.expand_candidates(hist, e), k).drop("a", "s")
        got = sc.top_candidates(hist, e, k)
        assert got.columns == each.columns and sorted(got.collect(), key=str) == sorted(each.collect(), key=str)
    windows = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert windows and not any("member" in line for line in windows)


def test_shuffles_get_partitions_by_the_size_of_the_table(spark, small_dir, monkeypatch):
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_PARTITION", 1000)
    before = {key: spark.conf.get(key, None) for key in (start, size)}
    try:
        table = read_table(spark, small_dir, "store_sales")
        sizing.partition_by_size(table)
        first = int(spark.conf.get(start))
        assert first > int(spark.conf.get("spark.sql.shuffle.partitions"))
        sizing.partition_by_size(table.limit(1))
        assert int(spark.conf.get(start)) == first
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
