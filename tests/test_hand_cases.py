"""Hand-worked cases on small rows built here, each checking one rule's arithmetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartwise.config import RunConfig
from cartwise.functions.columns import decode_shopper_key, encode_shopper_key, subcat_code
from cartwise.operators import affinity as aff
from cartwise.operators import assortment as asm
from cartwise.operators import feeds
from cartwise.operators import preferences as prefs
from cartwise.operators import scoring as sc
from cartwise.operators import seasonality as season
from cartwise.operators import shoppers as shop
from cartwise.operators import similarity as sim
from cartwise.sources.files import materialize

CFG = RunConfig()
AS_OF = CFG.as_of
D = dt.date
U = "member bigint, card int, created date"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_subcat_code(spark):
    df = spark.createDataFrame([(4, 30), (12, 5), (123, 1), (4, None)], "c int, s int")
    got = [r[0] for r in df.select(subcat_code(F.col("c"), F.col("s"))).collect()]
    assert got == ["0430", "1205", None, None]


def test_shopper_key_roundtrip_with_null_date(spark):
    df = spark.createDataFrame([(71000000123, 2, D(2004, 5, 6)), (5, 1, None)], U)
    key = encode_shopper_key(F.col("member"), F.col("card"), F.col("created"))
    m, c, cr = decode_shopper_key(key)
    got = df.select(key.alias("k"), m.alias("m"), c.alias("c"), cr.alias("cr")).collect()
    assert got[0]["k"] == "71000000123_2_2004-05-06" and got[0]["cr"] == D(2004, 5, 6)
    assert got[1]["k"] == "5_1_" and got[1]["cr"] is None and got[1]["m"] == 5


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5], [0.1, 0.3, 0.5, 0.8, 1.0]),
    ([1, 2, 2, 9], [0.1, 0.4, 0.4, 1.0]),
    ([7], [0.1]),
    ([3, 3, 3], [0.1, 0.1, 0.1]),
])
@pytest.mark.parametrize("ranged", [False, True])
def test_deciles(spark, values, expected, ranged):
    df = spark.createDataFrame([(i, 1, None, "0101", float(v)) for i, v in enumerate(values)],
                               f"{U}, subcat string, affinity double")
    pin = materialize if ranged else None
    got = [r["decile"] for r in aff.quantile_normalise(df, "subcat", materialize=pin).orderBy("member").collect()]
    assert got == pytest.approx(expected)


def test_ranged_deciles_split_a_hot_key_across_partitions(spark):
    hot = [(i, 1, None, "0101", float(i % 997)) for i in range(20000)]
    cold = [(i, 1, None, f"02{i % 50:02d}", float(i % 7)) for i in range(3000)]
    df = spark.createDataFrame(hot + cold, f"{U}, subcat string, affinity double").repartition(5)
    by_key = aff.quantile_normalise(df, "subcat")
    by_range = aff.quantile_normalise(df, "subcat", materialize=materialize)
    assert sorted(by_key.collect()) == sorted(by_range.collect())


def _directory(spark):
    return spark.createDataFrame([(1, 10, D(2000, 1, 1), 5, 5, 5)],
                                 "member bigint, card int, created date, home_club int, assigned_club int, "
                                 "issuing_club int")


def _visits(spark, data):
    return spark.createDataFrame(data, "member bigint, card int, subcat string, sale_date date, channel string")


def test_membership_affinity_two_cards_and_two_channels(spark):
    earlier = AS_OF - dt.timedelta(days=180)
    visits = _visits(spark, [(1, 10, "0430", AS_OF, "store"), (1, 11, "0430", AS_OF, "store"),
                             (1, 10, "0430", AS_OF, "online"), (1, 10, "0430", earlier, "store")])
    attributed = shop.attribute_to_membership(visits, _directory(spark), "subcat")
    got = aff.decayed_affinity(attributed, "subcat", AS_OF).collect()
    assert len(got) == 1 and got[0]["card"] == 10
    assert got[0]["affinity"] == pytest.approx(2 + math.exp(-1), abs=1e-9)


def test_two_cards_same_day_count_once_for_the_membership(spark):
    visits = _visits(spark, [(1, 10, "0430", AS_OF, "store"), (1, 11, "0430", AS_OF, "store")])
    attributed = shop.attribute_to_membership(visits, _directory(spark), "subcat")
    assert aff.decayed_affinity(attributed, "subcat", AS_OF).first()["affinity"] == pytest.approx(1.0)


def test_replaced_card_counts_on_its_final_card(spark):
    cards = spark.createDataFrame([(1, 10, D(2000, 1, 1), 5, 5, 5), (1, 11, D(2000, 1, 1), 5, 5, 5)],
                                  "member bigint, card int, created date, home_club int, assigned_club int, "
                                  "issuing_club int")
    visits = _visits(spark, [(1, 10, "0430", AS_OF, "store"), (1, 11, "0430", AS_OF, "store")])
    card_map = spark.createDataFrame([(1, D(2000, 1, 1), 10, 11), (1, D(2000, 1, 1), 10, 11)],
                                     "member bigint, created date, final_card int, card int")
    kept = shop.remap_replaced_cards(shop.attribute_keep_unknown(visits, cards, "subcat"), card_map)
    got = aff.decayed_affinity(kept, "subcat", AS_OF).collect()
    assert [(r["card"], r["affinity"]) for r in got] == [(10, pytest.approx(2.0))]


def test_unknown_card_dropped_or_kept(spark):
    visits = _visits(spark, [(1, 99, "0430", AS_OF, "store")])
    assert shop.attribute_to_card(visits, _directory(spark), "subcat").count() == 0
    kept = shop.attribute_keep_unknown(visits, _directory(spark), "subcat").collect()
    assert len(kept) == 1 and kept[0]["created"] is None


def test_roster_lifetime_excludes_the_obsolete_day(spark):
    roster = spark.createDataFrame(
        [(1, D(2025, 8, 1), D(2026, 1, 1), 10, 10, "P", "A", 3)],
        "member bigint, created date, obsolete date, primary_card int, card int, card_type string, "
        "card_status string, preferred_club int")
    visits = _visits(spark, [(1, 10, "0430", D(2025, 8, 1), "store"), (1, 10, "0430", D(2026, 1, 1), "store")])
    got = shop.attribute_by_roster(visits, roster, "subcat").collect()
    assert [r["sale_date"] for r in got] == [D(2025, 8, 1)]


def _scoring_inputs(spark):
    deciles = spark.createDataFrame([(1, 10, D(2000, 1, 1), "A", 1.0), (1, 10, D(2000, 1, 1), "B", 0.5)],
                                    f"{U}, subcat string, decile double")
    edges = spark.createDataFrame([("A", "C", 0.4), ("B", "C", 0.6), ("B", "D", 0.2), ("A", "B", 0.9)],
                                  "anchor string, target string, sim double")
    factors = spark.createDataFrame([("B", 1.0), ("C", 1.0), ("D", 1.0)], "target string, factor double")
    codes = sim.slice_codes(edges)
    return deciles, edges, factors, codes


@pytest.mark.parametrize("method,expected", [
    ("weighted_max", {"C": (0.4, "A"), "D": (0.1, "B")}),
    ("max", {"C": (0.6, "B"), "D": (0.2, "B")}),
    ("weighted_mean", {"C": (0.7 / 1.5, None), "D": (0.1 / 1.5, None)}),
])
def test_scoring_methods(spark, method, expected):
    deciles, edges, factors, codes = _scoring_inputs(spark)
    out = sc.subcat_scores(deciles, edges, factors, 1e-12, method=method, slice_code_set=codes)
    got = {r["subcat"]: (r["score"], r["anchor"] if "anchor" in out.columns else None) for r in out.collect()}
    assert set(got) == set(expected)
    for k, (score, anchor) in expected.items():
        assert got[k][0] == pytest.approx(score) and got[k][1] == anchor


def test_tasks_fan_out_histories_of_a_fixed_size(spark, monkeypatch):
    monkeypatch.setattr(sc, "HISTORY_ROWS_PER_TASK", 100)
    deciles = spark.range(4000).selectExpr("id % 800 as member", "1 as card", "cast(null as date) as created",
                                           "string(id div 800) as subcat", "0.5d as decile")
    per_task = [r["count"] for r in sc.history(deciles, "subcat").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4000 and len(per_task) >= 35 and max(per_task) <= 300


def test_smoothed_means_let_rarely_bought_codes_count(spark):
    deciles, edges, factors, codes = _scoring_inputs(spark)
    out = sc.subcat_scores(deciles, edges, factors, 1e-12, method="weighted_mean", slice_code_set=codes, smooth=True)
    assert {r["subcat"]: r["score"] for r in out.collect()} == {
        "C": pytest.approx((0.4 + 0.75 * 0.6) / 1.75), "D": pytest.approx(0.75 * 0.2 / 1.75)}
    with pytest.raises(ValueError):
        sc.subcat_scores(deciles, edges, factors, 1e-12, smooth=True)


def test_seasonality_reminder_and_scaling(spark):
    deciles, edges, _, _ = _scoring_inputs(spark)
    factors = spark.createDataFrame([("C", 1.5)], "target string, factor double")
    scores = sc.subcat_scores(deciles, edges, factors, 1e-12)
    lapsed = spark.createDataFrame([(1, 10, D(2000, 1, 1), "D")], f"{U}, subcat string")
    boosted = sc.boost_reminders(scores, lapsed, 0.2)
    got = dict(rows(boosted, "subcat", "score"))
    assert got == {"C": pytest.approx(0.6), "D": pytest.approx(0.3)}
    scaled = dict(rows(sc.scale_scores(boosted, 0.3), "subcat", "score"))
    assert scaled == {"C": pytest.approx(0.3), "D": pytest.approx(0.15)}


def test_target_without_the_target_month_vanishes(spark):
    season_rows = spark.createDataFrame([("C", 1.3, D(2026, 1, 1))], "subcat string, factor double, month_start date")
    profile = season.monthly_profile(season_rows)
    vocab = spark.createDataFrame([("C",), ("D",)], "target string")
    got = dict(rows(season.target_season_factor(vocab, profile, 8), "target", "factor"))
    assert got == {"C": 0.0, "D": 1.0}


def test_item_scores_with_neighbour_ties_seasonality_and_breadth(spark):
    deciles = spark.createDataFrame([(1, 10, D(2000, 1, 1), 100, 0.5)], f"{U}, item bigint, decile double")
    edges = spark.createDataFrame([(100, 200, 0.8), (100, 300, 0.8), (100, 400, 0.7)],
                                  "anchor bigint, target bigint, sim double")
    factors = spark.createDataFrame([(100, 2.0)], "item bigint, factor double")
    weighted = season.apply_anchor_seasonality(sim.top_neighbours(edges, 1), factors)
    taxonomy = spark.createDataFrame([(200, 7, 1), (300, 8, 1), (400, 7, 2), (100, 9, 9)],
                                     "item bigint, category int, subcategory int")
    breadth = spark.createDataFrame([(1, 10, D(2000, 1, 1), 7, 2)], f"{U}, category int, items bigint")
    out = sc.item_scores(deciles, weighted, taxonomy, breadth)
    assert dict(rows(out, "item", "score")) == {200: pytest.approx(2.4), 300: pytest.approx(0.8)}


def test_split_date_separates_before_and_after(spark):
    split = CFG.train_start
    visits = spark.createDataFrame(
        [(1, 10, D(2000, 1, 1), "0430", 5, split, 1.0, 2.0), (1, 10, D(2000, 1, 1), "0430", 5,
                                                             split - dt.timedelta(days=1), 3.0, 4.0)],
        f"{U}, subcat string, item bigint, sale_date date, qty double, spend double")
    t = prefs.purchase_totals(visits, split).first()
    assert (t["before_visits"], t["after_visits"], t["before_qty"], t["after_spend"]) == (1, 1, 3.0, 2.0)


@pytest.mark.parametrize("category,expected_rank", [(3, 2), (79, 1)])
def test_best_available_item(spark, category, expected_rank):
    stock = spark.createDataFrame([(1, 7, "A", 0.0, CFG.stock_ds), (2, 7, "A", 4.0, CFG.stock_ds)],
                                  "item bigint, club int, status string, on_hand double, ds date")
    items = spark.createDataFrame([(1, category, CFG.catalog_ds), (2, category, CFG.catalog_ds)],
                                  "item bigint, category int, ds date")
    available = asm.club_availability(stock, items, CFG.stock_ds, CFG.catalog_ds, CFG.stock_exempt_categories)
    ranks = spark.createDataFrame([(7, "0301", 1, 1), (7, "0301", 2, 2)],
                                  "club int, subcat string, item bigint, rank int")
    best = asm.best_available_item(ranks, available).first()
    assert best["rank"] == expected_rank and best["item"] == expected_rank


def test_weekday_profile(spark):
    factors = spark.createDataFrame([(5, 1, 1.4), (5, 2, 3.5), (5, 2, 0.7), (5, 9, 9.0)],
                                    "item bigint, day int, factor double")
    p = season.weekday_profile(factors).first()
    assert p["sun"] == pytest.approx(0.2) and p["mon"] == pytest.approx(0.5)
    assert all(p[d] == 0.0 for d in ("tue", "wed", "thu", "fri", "sat"))
    recs = spark.createDataFrame([(6,)], "item bigint")
    other = season.attach_weekday_profile(recs, season.weekday_profile(factors)).first()
    assert other["mon"] == pytest.approx(1 / 7)


def test_diversify_caps_each_category(spark):
    recs = spark.createDataFrame(
        [(1, 10, D(2000, 1, 1), 1, s, f"01{i}", i) for i, s in enumerate([0.9, 0.8, 0.7, 0.6])]
        + [(1, 10, D(2000, 1, 1), 2, 0.1, "0201", 9)],
        f"{U}, category int, score double, subcat string, item bigint")
    out = feeds.diversify(recs, 3, 4, [F.col("score").desc(), F.col("subcat"), F.col("item")])
    assert [r["score"] for r in out.orderBy("rank").collect()] == [0.9, 0.8, 0.7, 0.1]
