"""Co-purchase similarity edges: slicing, business rules and best neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import code_prefix, lit_date
from cartwise.functions.sizing import SIDE_TABLE_ROW_LIMIT, broadcast_if_small


class EmptySliceError(RuntimeError):
    """The similarity slice selected no edge, so nothing can be scored."""


def similarity_slice(sim: DataFrame, ds: dt.date, member_type: str = "all", weights: str = "1&1",
                     region: str = "all", check_empty: bool = True) -> DataFrame:
    """Edges of one snapshot and segment without self pairs; the largest sim per pair.

    The overall segment is member type 'all' at level 'overall'; any other
    member type is read at level 'member'.  An empty slice raises.
    """
    level = "overall" if member_type == "all" else "member"
    edges = (
        sim.where(
            (F.col("region") == region)
            & (F.col("member_type") == member_type)
            & (F.col("level") == level)
            & (F.col("weights") == weights)
            & (F.col("ds") == lit_date(ds))
            & (F.col("anchor") != F.col("target"))
        )
        .groupBy("anchor", "target")
        .agg(F.max("sim").alias("sim"))
    )
    if check_empty and edges.isEmpty():
        raise EmptySliceError(f"similarity slice {ds} {region}/{member_type}/{weights} is empty")
    return edges


def target_vocabulary(edges: DataFrame) -> DataFrame:
    """The codes that can be recommended: distinct targets of the slice."""
    return edges.select("target").distinct()


def slice_codes(edges: DataFrame) -> DataFrame:
    """Every code found on either side of the slice."""
    return edges.select(F.col("anchor").alias("code")).unionByName(
        edges.select(F.col("target").alias("code"))
    ).distinct()


def damp_targets(edges: DataFrame, damped: DataFrame, factor: float = 0.5,
                 limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """sim * factor where the target is in the damped set."""
    d = broadcast_if_small(damped.select(F.col("code").alias("_d")).distinct(), limit)
    return edges.join(d, edges["target"] == d["_d"], "left").select(
        "anchor", "target",
        F.when(F.col("_d").isNotNull(), F.col("sim") * F.lit(factor)).otherwise(F.col("sim")).alias("sim"),
    )


def exclude_categories(edges: DataFrame, categories, anchors) -> DataFrame:
    """Listed categories take no part; listed anchor codes may not be anchors."""
    cats = list(categories)
    return edges.where(
        ~code_prefix(F.col("anchor")).isin(cats)
        & ~code_prefix(F.col("target")).isin(cats)
        & ~F.col("anchor").isin(list(anchors))
    )


def restrict_category(edges: DataFrame, category: str, allowed) -> DataFrame:
    """Within one category only the allowed codes take part, on either side."""
    ok = list(allowed)

    def passes(c):
        return (code_prefix(c) != category) | c.isin(ok)

    return edges.where(passes(F.col("anchor")) & passes(F.col("target")))


def block_cross_group(edges: DataFrame, group_a, group_b) -> DataFrame:
    """Drop edges from one group to the other, in both directions."""
    a, b = list(group_a), list(group_b)
    cross = (F.col("anchor").isin(a) & F.col("target").isin(b)) | (
        F.col("anchor").isin(b) & F.col("target").isin(a)
    )
    return edges.where(~cross)


def rule_filtered_edges(edges: DataFrame, damped: DataFrame, cfg) -> DataFrame:
    """Damping, excluded categories and anchors, then the restricted category."""
    out = damp_targets(edges, damped, cfg.damping, cfg.broadcast_row_limit)
    out = exclude_categories(out, cfg.excluded_categories, cfg.excluded_anchors)
    out = restrict_category(out, cfg.restricted_category, cfg.restricted_allowed)
    if cfg.block_cross_group:
        out = block_cross_group(out, cfg.dog_codes, cfg.cat_codes)
    return out


def default_damped_codes(edges: DataFrame, categories=("03",)) -> DataFrame:
    """Every code of the damped categories found in the slice."""
    return slice_codes(edges).where(code_prefix(F.col("code")).isin(list(categories)))


def item_slice(sim: DataFrame, ds: dt.date, region: str = "all", member_type: str = "all") -> DataFrame:
    return sim.where(
        (F.col("ds") == lit_date(ds)) & (F.col("region") == region) & (F.col("member_type") == member_type)
    ).select("anchor", "target", "sim")


def apply_blocklists(edges: DataFrame, blocked_anchors: DataFrame, blocked_targets: DataFrame,
                     limit: int = SIDE_TABLE_ROW_LIMIT) -> DataFrame:
    """Drop edges whose anchor or target item is blocked."""
    ba = broadcast_if_small(blocked_anchors.select(F.col("item").alias("anchor")).distinct(), limit)
    bt = broadcast_if_small(blocked_targets.select(F.col("item").alias("target")).distinct(), limit)
    return edges.join(ba, "anchor", "left_anti").join(bt, "target", "left_anti")


def top_neighbours(edges: DataFrame, k: int = 1) -> DataFrame:
    """Each anchor's targets whose sim has competition rank <= k; ties are kept."""
    w = Window.partitionBy("anchor").orderBy(F.col("sim").desc())
    return edges.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= k).drop("_rk")


def blocked_items(items: DataFrame, modulus: int) -> DataFrame:
    """Items whose id is a multiple of ``modulus``, the default blocklist rule."""
    return items.select("item").where(F.col("item") % modulus == 0).distinct()
