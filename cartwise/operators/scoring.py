"""Scoring: fan a shopper's history out through similarity edges and aggregate.

The fan-out is the largest intermediate of a run (the history length times
the edges per anchor).  Shoppers' deciles are hash-partitioned by membership
once; the edge table is broadcast, in as many parts of a checked size as it
needs, each with targets of its own; so the fan-out, the per-(shopper, target)
aggregate and the purchase removal all stay inside that partitioning instead
of shuffling the fanned-out rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER
from cartwise.functions.sizing import SIDE_TABLE_ROW_LIMIT, broadcast_if_small

# Rows of shoppers' histories that one task fans out; each meets up to a few hundred edges.
HISTORY_ROWS_PER_TASK = 20_000


def history(deciles: DataFrame, key: str, weight: str = "decile") -> DataFrame:
    """A shopper's anchors with weight a, partitioned by membership.

    The number of partitions follows the rows, so what a task fans out and
    aggregates stays the same size however many shoppers there are.  A
    shopper's rows come one after another, so the aggregate over their fan-out
    works on few groups at a time.  They come in the order of their anchors, so
    sums over them don't depend on how the rows were dealt out.
    """
    spark = deciles.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-deciles.count() // HISTORY_ROWS_PER_TASK))
    each = F.struct(F.col(key).alias("anchor"), F.col(weight).alias("a"))
    return deciles.repartition(tasks, "member").groupBy(*SHOPPER).agg(
        F.sort_array(F.collect_list(each)).alias("_codes")).select(
        *SHOPPER, F.inline("_codes"))


def item_history(deciles: DataFrame) -> DataFrame:
    """A shopper's items with weight a, partitioned by membership; each has few neighbours to fan out to."""
    return deciles.select(*SHOPPER, F.col("item").alias("anchor"), F.col("decile").alias("a")).repartition("member")


def _stacked(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def as_parts(edges: DataFrame | Sequence[DataFrame]) -> Sequence[DataFrame]:
    """Edges as the list of parts that they came in, or as one."""
    return [edges] if isinstance(edges, DataFrame) else edges


def expand_candidates(hist: DataFrame, edges: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """One row per shopper, anchor and target with v = a * s; other columns of ``hist`` come first."""
    kept = [c for c in hist.columns if c not in ("anchor", "a")]
    return _stacked([
        hist.join(e.select("anchor", "target", F.col("sim").alias("s")), "anchor").select(
            *kept, "anchor", "target", "a", "s", (F.col("a") * F.col("s")).alias("v"))
        for e in as_parts(edges)])


def with_bought_marks(cands: DataFrame, hist: DataFrame, value: str = "v") -> DataFrame:
    """Candidates stacked with one marker row per code the shopper already bought.

    Both inputs come from the same membership-partitioned history, so the
    union keeps that partitioning and the per-target aggregate that follows
    both scores and flags purchases without shuffling the fan-out.
    """
    marks = hist.select(
        *SHOPPER, F.col("anchor").alias("target"), F.lit(None).cast("double").alias(value),
        F.lit(None).cast(hist.schema["anchor"].dataType).alias("anchor"), F.lit(1).alias("_b"),
    )
    return cands.select(*SHOPPER, "target", value, "anchor", F.lit(0).alias("_b")).unionByName(marks)


def best_by_target(cands: DataFrame, value: str = "v") -> DataFrame:
    """max(value) per shopper and target, and whether the target was bought (``_bought``)."""
    return cands.groupBy(*SHOPPER, "target").agg(F.max(value).alias("score"), F.max("_b").alias("_bought"))


def ranked_edges(edges: DataFrame, value: Callable[[Column], Column], levels: int) -> DataFrame:
    """``edges`` with ``number``, theirs among the edges of the target, and ``places``, by decile.

    A place tells where a candidate of this edge stands among all that its
    target can have, with the edge's number in the lower 32 bits.  A target's
    candidates differ by anchor and decile only, so they are ordered here once,
    by ``value`` (of a decile) and then the smallest anchor.  The fan-out then
    finds the winner as the largest whole number.
    """
    numbered = edges.withColumn("number", F.row_number().over(Window.partitionBy("target").orderBy("anchor")).cast("long"))
    by_value = Window.partitionBy("target").orderBy("_v", F.desc("anchor"), "_level")
    each = numbered.withColumn("_level", F.explode(F.sequence(F.lit(1), F.lit(levels)))).withColumn(
        "_v", value(F.col("_level").cast("double") / F.lit(float(levels)))).withColumn(
        "_place", F.shiftleft(F.row_number().over(by_value).cast("long"), 32) + F.col("number"))
    return each.groupBy(*numbered.columns).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_level", "_place"))), lambda x: x["_place"]).alias("places"))


def with_own_codes(edges: DataFrame) -> DataFrame:
    """``edges`` (``_b`` 0), and for each target a row from that code to itself without values (``_b`` 1).

    A history joined with them gives its candidates and, in the same pass, a
    marker for each target that the shopper already bought.
    """
    own = edges.select("target").distinct().select(
        F.col("target").alias("anchor"), "target",
        *[F.lit(None).cast(edges.schema[c].dataType).alias(c) for c in edges.columns if c not in ("anchor", "target")],
        F.lit(1).alias("_b"))
    return edges.withColumn("_b", F.lit(0)).unionByName(own)


def best_with_anchor(hist: DataFrame, edges: DataFrame, method: str, levels: int, idf: DataFrame | None = None) -> DataFrame:
    """:func:`best_by_target` and the ``anchor`` that the best value came from; of equal ones the smallest code.

    Score and anchor come from one aggregate over one fan-out.  The anchor
    travels as a number, so the aggregate keeps whole numbers only and can spill.
    """
    e = edges.select("anchor", "target", F.col("sim").alias("s"))
    if method == "idf_max":
        i = idf.select(F.col("subcat").alias("anchor"), F.col("idf").alias("w"))
        e = e.join(i, "anchor", "left").fillna(0.0, ["w"])
    value = {"max": lambda a: F.col("s"), "weighted_max": lambda a: a * F.col("s"), "idf_max": lambda a: a * F.col("w") * F.col("s")}[method]
    ranked = ranked_edges(e, value, levels)
    best = hist.join(F.broadcast(with_own_codes(ranked)), "anchor").select(
        *SHOPPER, "target", value(F.col("a")).alias("v"), "_b",
        F.get("places", F.round(F.col("a") * levels).cast("int") - 1).alias("place"),
    ).groupBy(*SHOPPER, "target").agg(
        F.max("v").alias("score"), F.max("_b").alias("_bought"), F.max("place").bitwiseAND(F.lit((1 << 32) - 1)).alias("number"))
    return best.where("score is not null").join(
        F.broadcast(ranked.select("target", "number", "anchor")), ["target", "number"]).select(
        *SHOPPER, "target", "score", "_bought", "anchor")


def purchase_filter(scores: DataFrame, purchased: str) -> DataFrame:
    """Drop bought targets (``exclude``), keep only them (``keep``), or neither."""
    if purchased == "exclude":
        scores = scores.where(F.col("_bought") == 0)
    elif purchased == "keep":
        scores = scores.where(F.col("_bought") == 1)
    return scores.drop("_bought")


def weighted_mean_by_target(hist: DataFrame, edges: DataFrame, codes: DataFrame) -> DataFrame:
    """sum(a * s) per shopper and target over the shopper's denominator, with ``_bought``.

    The denominator, the sum of a over the shopper's codes found anywhere in
    the similarity slice, is one more target (null) that each of these codes
    leads to with similarity 1.  So it comes from the same aggregate as the
    numerators and the bought markers, and nothing leaves the membership
    partitioning.  A window over the aggregated rows of each shopper (at most
    the vocabulary) spreads it.
    """
    e = with_own_codes(edges.select("anchor", "target", F.col("sim").alias("s")))
    whole = codes.select(F.col("code").alias("anchor")).distinct().select(
        "anchor", F.lit(None).cast(e.schema["target"].dataType).alias("target"), F.lit(1.0).alias("s"), F.lit(0).alias("_b"))
    sums = hist.join(F.broadcast(e.unionByName(whole)), "anchor").groupBy(*SHOPPER, "target").agg(
        F.sum(F.col("a") * F.col("s")).alias("_s"), F.max("_b").alias("_bought"))
    den = F.max(F.when(F.col("target").isNull(), F.col("_s"))).over(Window.partitionBy(*SHOPPER))
    spread = sums.withColumn("_den", den)
    return spread.where(F.col("target").isNotNull() & F.col("_s").isNotNull() & (F.col("_den") != 0)).select(
        *SHOPPER, "target", (F.col("_s") / F.col("_den")).alias("score"), "_bought"
    )


def with_idf_weight(hist: DataFrame, idf: DataFrame, limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Replace a by a * idf(anchor); a code missing from the idf table counts 0."""
    i = broadcast_if_small(idf.select(F.col("subcat").alias("anchor"), F.col("idf").alias("_idf")), limit)
    return hist.join(i, "anchor", "left").select(
        *SHOPPER, "anchor", (F.col("a") * F.coalesce(F.col("_idf"), F.lit(0.0))).alias("a")
    )


def apply_target_factor(scores: DataFrame, factors: DataFrame, limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """score * factor of the target; one factor per vocabulary code."""
    f = broadcast_if_small(factors.select("target", F.col("factor").alias("_f")), limit)
    cols = [c for c in scores.columns]
    return scores.join(f, "target", "left").select(
        *[(F.col("score") * F.coalesce(F.col("_f"), F.lit(1.0))).alias("score") if c == "score" else F.col(c)
          for c in cols]
    )


def threshold_scores(scores: DataFrame, t: float) -> DataFrame:
    return scores.where(F.col("score") > F.lit(t))


def apply_target_idf(scores: DataFrame, idf: DataFrame, limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """score * idf(target); a code missing from the idf table counts 0."""
    i = broadcast_if_small(idf.select(F.col("subcat").alias("target"), F.col("idf").alias("_idf")), limit)
    cols = [c for c in scores.columns]
    return scores.join(i, "target", "left").select(
        *[(F.col("score") * F.coalesce(F.col("_idf"), F.lit(0.0))).alias("score") if c == "score" else F.col(c)
          for c in cols]
    )


def subcat_idf(affinity: DataFrame) -> DataFrame:
    """ln(N / n(k)): N shoppers with any affinity, n(k) of them with a row for code k."""
    shoppers = affinity.select(*SHOPPER).distinct()
    n_total = shoppers.select(F.count(F.lit(1))).scalar()
    per_key = affinity.groupBy("subcat").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.select("subcat", F.log(n_total.cast("double") / F.col("_n").cast("double")).alias("idf"))


def top_candidates_per_anchor(cands: DataFrame, k: int = 1, by: Sequence[str] = (*SHOPPER, "anchor")) -> DataFrame:
    """Per shopper and anchor, candidates whose v has competition rank <= k."""
    w = Window.partitionBy(*by).orderBy(F.col("v").desc())
    return cands.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= k).drop("_rk")


def top_candidates(hist: DataFrame, edges: DataFrame | Sequence[DataFrame], k: int = 1,
                   limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """:func:`top_candidates_per_anchor` of all that a history fans out to; a shopper has an anchor once.

    Shoppers with the same weight for an anchor have the same candidates there,
    so these are ranked once for all of them, and only the best fan out.
    """
    weights = hist.select("anchor", "a").distinct()
    best = top_candidates_per_anchor(expand_candidates(weights, edges), k, ("anchor", "a"))
    return hist.join(broadcast_if_small(best, limit), ["anchor", "a"]).select(*SHOPPER, "anchor", "target", "v")


# Adjustments after scoring -------------------------------------------------

def boost_reminders(scores: DataFrame, lapsed: DataFrame, bonus: float = 0.2) -> DataFrame:
    """score + bonus where the shopper bought the code before the training window.

    ``lapsed`` holds distinct (member, card, created, subcat) with a non-empty
    "before" list.  No rows are created and the anchor column is dropped.
    """
    l = lapsed.select(
        F.col("member").alias("_m"), F.col("card").alias("_c"), F.col("created").alias("_cr"),
        F.col("subcat").alias("_s"), F.lit(True).alias("_hit"),
    ).distinct()
    cond = (
        (scores["member"] == l["_m"]) & (scores["card"] == l["_c"])
        & (scores["created"] == l["_cr"]) & (scores["subcat"] == l["_s"])
    )
    return scores.join(l, cond, "left").select(
        *SHOPPER, "subcat",
        F.when(F.col("_hit"), F.col("score") + F.lit(bonus)).otherwise(F.col("score")).alias("score"),
    )


def scope_scores(scores: DataFrame, scope: DataFrame, limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Keep codes of the campaign scope, used as a set."""
    s = broadcast_if_small(scope.select(F.col("subcat").alias("subcat")).distinct(), limit)
    return scores.join(s, "subcat", "left_semi")


def scale_scores(scores: DataFrame, ceiling: float = 0.3) -> DataFrame:
    """score * ceiling / the largest score, the maximum computed as a scalar subquery."""
    top = scores.select(F.max("score")).scalar()
    return scores.withColumn("score", F.col("score") * F.lit(ceiling) / top)


# Item grain ---------------------------------------------------------------

def category_breadth(affinity: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct items bought per shopper and category."""
    t = taxonomy.where(F.col("category").isNotNull()).select("item", "category")
    return (
        affinity.select(*SHOPPER, "item").join(t, "item", "inner")
        .groupBy(*SHOPPER, "category").agg(F.countDistinct("item").alias("items"))
    )


def boost_by_category(scores: DataFrame, taxonomy: DataFrame, breadth: DataFrame) -> DataFrame:
    """score * (1 + n), n the shopper's breadth in the target's category (0 when absent)."""
    t = taxonomy.select(F.col("item").alias("target"), F.col("category").alias("_cat"))
    b = breadth.select(
        F.col("member").alias("_m"), F.col("card").alias("_c"), F.col("created").alias("_cr"),
        F.col("category").alias("_bcat"), F.col("items").alias("_n"),
    )
    j = scores.join(t, "target", "left")
    cond = (
        (j["member"] == b["_m"]) & (j["card"] == b["_c"]) & j["created"].eqNullSafe(b["_cr"])
        & (j["_cat"] == b["_bcat"])
    )
    return j.join(b, cond, "left").select(
        *SHOPPER, "target",
        (F.col("score") * (F.lit(1.0) + F.coalesce(F.col("_n"), F.lit(0)).cast("double"))).alias("score"),
    )


def item_score_steps(hist: DataFrame, edges: DataFrame, taxonomy: DataFrame, breadth: DataFrame) -> dict[str, DataFrame]:
    """The steps from a history to item scores over one part of the edges, in order.

    ``candidate`` fans out (v = a * w), ``best_neighbour_score`` takes the best per
    target, ``purchases_removed`` drops bought targets, and ``category_boost`` raises
    what is left by the shopper's breadth in the target's category.
    """
    cands = hist.join(edges.select("anchor", "target", "w"), "anchor").select(
        *SHOPPER, "anchor", "target", (F.col("a") * F.col("w")).alias("v"))
    best = best_by_target(with_bought_marks(cands, hist)).where(F.col("score").isNotNull())
    left = purchase_filter(best, "exclude")
    return {"candidate": cands, "best_neighbour_score": best, "purchases_removed": left,
            "category_boost": boost_by_category(left, taxonomy, breadth)}


def item_scores(deciles: DataFrame, weighted_edges: DataFrame | Sequence[DataFrame], taxonomy: DataFrame,
                breadth: DataFrame) -> DataFrame:
    """max(a * w) over best neighbours, purchases removed, boosted by category breadth."""
    hist = item_history(deciles)
    scored = _stacked([item_score_steps(hist, e, taxonomy, breadth)["category_boost"] for e in as_parts(weighted_edges)])
    return scored.select(*SHOPPER, F.col("target").alias("item"), "score")


def subcat_scores(deciles: DataFrame, edges: DataFrame | Sequence[DataFrame], factors: DataFrame, threshold: float,
                  method: str = "weighted_max", idf: DataFrame | None = None, slice_code_set: DataFrame | None = None,
                  purchased: str = "exclude", target_idf: DataFrame | None = None, with_anchor: bool = True,
                  limit: int = SIDE_TABLE_ROW_LIMIT, levels: int = 10, smooth: bool = False) -> DataFrame:
    """Scores per shopper and target code for one scoring method.

    Methods: ``weighted_max`` max(a * s) (production); ``max`` max(s);
    ``weighted_mean`` sum(a * s) / sum(a); ``idf_mean`` the mean with a * idf;
    ``idf_max`` max(a * idf * s).  Then the target's seasonality factor, purchase
    removal (or keeping, in reward mode), an optional target idf and the threshold.
    The methods that take a maximum also tell the anchor it came from.
    With ``smooth``, the means weigh a decile a as (a + 1) / 2, so that rarely
    bought codes still count.  ``levels`` is the number of different deciles, and
    ``limit`` the largest side table, in rows, that is broadcast.
    """
    if method not in ("weighted_max", "idf_max", "max", "weighted_mean", "idf_mean"):
        raise ValueError(f"unknown scoring method {method}")
    if smooth and "mean" not in method:
        raise ValueError("only means can be smoothed")
    base = history(deciles, "subcat")
    hist = base.withColumn("a", (F.col("a") + 1) / 2) if smooth else base
    if method == "idf_mean" or method == "idf_max" and not with_anchor:
        hist = with_idf_weight(hist, idf, limit)

    def scored(part: DataFrame) -> DataFrame:
        if "mean" in method:
            best = weighted_mean_by_target(hist, part, slice_code_set)
        elif with_anchor:
            best = best_with_anchor(base, part, method, levels, idf)
        else:
            value = F.col("sim") if method == "max" else F.col("a") * F.col("sim")
            sides = F.broadcast(with_own_codes(part.select("anchor", "target", "sim")))
            best = best_by_target(hist.join(sides, "anchor").withColumn("v", value)).where("score is not null")
        best = apply_target_factor(purchase_filter(best, purchased), factors, limit)
        if target_idf is not None:
            best = apply_target_idf(best, target_idf, limit)
        return threshold_scores(best, threshold)

    whole = _stacked([scored(part) for part in as_parts(edges)])
    return whole.withColumnRenamed("target", "subcat")
