"""Shoppers: eligible memberships and cards, directories and purchase attribution.

Directory windows are partitioned by membership, whose groups are a few
snapshots and cards, so they never skew.  Attribution joins run on the
deduplicated daily visits, never on raw lines, so a hot membership reaches
the join as at most one row per card, key, day and channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import home_club, lit_date


def eligible_memberships(memberships: DataFrame, cutoff: dt.date, active=("A", "E", "P")) -> DataFrame:
    """Current personal US (or unknown country) memberships, active and not obsolete."""
    return memberships.where(
        (F.col("current_flag") == "Y")
        & F.col("status").isin(list(active))
        & (F.col("obsolete") >= lit_date(cutoff))
        & (F.col("business_type") == 0)
        & (F.col("country").isNull() | (F.col("country") == "US"))
    )


def _eligible_pairs(memberships, cards, cutoff, active, primary_only):
    card_pred = F.col("current_flag") == "Y"
    if primary_only:
        card_pred = card_pred & (F.col("card_type") == "P")
    m = eligible_memberships(memberships, cutoff, active).select(
        "member", "created", "assigned_club", "issuing_club", "snapshot_begin", "snapshot_end", "status"
    )
    c = cards.where(card_pred).select("member", "card", "preferred_club")
    return m.join(c, "member", "inner").select(
        "member", "card", "created",
        home_club(F.col("preferred_club"), F.col("assigned_club"), F.col("issuing_club")).alias("home_club"),
        "assigned_club", "issuing_club", "snapshot_begin", "snapshot_end", "status",
    ).distinct()


def eligible_primary_cards(memberships, cards, cutoff, active=("A", "E", "P")) -> DataFrame:
    """Distinct eligible membership snapshots joined to their current primary card."""
    return _eligible_pairs(memberships, cards, cutoff, active, primary_only=True)


DIRECTORY_COLUMNS = ["member", "card", "created", "home_club", "assigned_club", "issuing_club"]


def _newest(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _club_order():
    return [
        F.col("home_club").asc_nulls_last(),
        F.col("assigned_club").asc_nulls_last(),
        F.col("issuing_club").asc_nulls_last(),
        F.col("created").asc_nulls_last(),
        F.col("snapshot_end").desc_nulls_last(),
    ]


def member_directory(eligible_primary: DataFrame) -> DataFrame:
    """One row per membership: the newest snapshot's primary card, creation date and clubs."""
    order = [F.col("snapshot_begin").desc_nulls_last(), F.col("card").asc()] + _club_order()
    return _newest(eligible_primary, ["member"], order).select(*DIRECTORY_COLUMNS)


def card_directory(memberships, cards, cutoff, active=("A", "E", "P")) -> DataFrame:
    """One row per eligible membership and card (any card type): the newest snapshot."""
    pairs = _eligible_pairs(memberships, cards, cutoff, active, primary_only=False)
    order = [F.col("snapshot_begin").desc_nulls_last()] + _club_order()
    return _newest(pairs, ["member", "card"], order).select(*DIRECTORY_COLUMNS)


def active_members(eligible_primary: DataFrame, active=("A", "E", "P")) -> DataFrame:
    """The shopper key of each active membership."""
    kept = eligible_primary.where(F.col("status").isin(list(active)))
    order = [F.col("snapshot_begin").desc_nulls_last(), F.col("card").asc()] + _club_order()
    return _newest(kept, ["member"], order).select("member", "card", "created")


def distinct_visits(lines: DataFrame, key: str) -> DataFrame:
    """One row per card, key, day and channel."""
    return lines.select("member", "card", key, "sale_date", "channel").distinct()


def attribute_to_membership(visits: DataFrame, directory: DataFrame, key: str) -> DataFrame:
    """Credit every card's visits to the membership's primary card, from its creation date."""
    d = directory.select("member", F.col("card").alias("_dcard"), "created")
    return (
        visits.join(d, "member", "inner")
        .where(F.col("sale_date") >= F.col("created"))
        .select("member", F.col("_dcard").alias("card"), "created", key, "sale_date", "channel")
        .distinct()
    )


def attribute_to_card(visits: DataFrame, directory: DataFrame, key: str) -> DataFrame:
    """Credit visits to known eligible cards; unknown cards are dropped."""
    d = directory.select("member", "card", "created")
    return (
        visits.join(d, ["member", "card"], "inner")
        .where(F.col("sale_date") >= F.col("created"))
        .select("member", "card", "created", key, "sale_date", "channel")
        .distinct()
    )


def attribute_keep_unknown(visits: DataFrame, directory: DataFrame, key: str) -> DataFrame:
    """As :func:`attribute_to_card`, but unknown cards stay with a null creation date."""
    d = directory.select("member", "card", "created")
    return (
        visits.join(d, ["member", "card"], "left")
        .where(F.col("created").isNull() | (F.col("sale_date") >= F.col("created")))
        .select("member", "card", "created", key, "sale_date", "channel")
        .distinct()
    )


def remap_replaced_cards(rows: DataFrame, card_map: DataFrame) -> DataFrame:
    """Move a replaced card's rows to its final card, one hop; two null dates match."""
    final = (
        card_map.distinct()
        .groupBy("member", "card", "created")
        .agg(F.min("final_card").alias("_final"))
        .withColumnRenamed("member", "_m").withColumnRenamed("card", "_c")
        .withColumnRenamed("created", "_cr")
    )
    cond = (
        (rows["member"] == final["_m"]) & (rows["card"] == final["_c"])
        & rows["created"].eqNullSafe(final["_cr"])
    )
    cols = [c for c in rows.columns]
    return rows.join(final, cond, "left").select(
        *[F.coalesce(F.col("_final"), F.col("card")).alias("card") if c == "card" else F.col(c) for c in cols]
    )


def explode_roster(roster: DataFrame) -> DataFrame:
    """One row per roster card, carrying the membership's primary card and validity dates."""
    return roster.select(
        "member", "created", "obsolete", "primary_card", F.inline("cards")
    ).select(
        "member", "created", "obsolete", "primary_card", "card", "card_type", "card_status", "preferred_club"
    )


def attribute_by_roster(visits: DataFrame, roster_cards: DataFrame, key: str, upper_bound: bool = True) -> DataFrame:
    """Credit visits to the roster's primary card within the membership's lifetime."""
    r = roster_cards.where(F.col("primary_card").isNotNull()).select(
        "member", "card", "created", "obsolete", "primary_card"
    )
    cond = F.col("sale_date") >= F.col("created")
    if upper_bound:
        cond = cond & (F.col("sale_date") < F.col("obsolete"))
    return (
        visits.join(r, ["member", "card"], "inner")
        .where(cond)
        .select("member", F.col("primary_card").alias("card"), "created", key, "sale_date", "channel")
        .distinct()
    )
