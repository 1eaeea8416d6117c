"""One scoring run: every stage of the pipelines as a cached property.

A :class:`ScoringRun` binds the input tables of one data folder to a
:class:`~cartwise.config.RunConfig`.  A stage is planned when it is first asked
for, and outputs share it.  Stages that are read more than once are written
then, so asking for a feed already runs the work before them; what follows
them runs when an output is written or collected.  ``close()`` deletes the
written stages; a run is also a context manager that does so.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import RunConfig
from cartwise.functions.columns import SHOPPER, code_prefix
from cartwise.functions.sizing import broadcast_if, broadcast_parts, partition_by_size, row_count_at_most
from cartwise.operators import affinity as aff
from cartwise.operators import assortment as asm
from cartwise.operators import feeds
from cartwise.operators import inspection as insp
from cartwise.operators import preferences as prefs
from cartwise.operators import sales
from cartwise.operators import scoring as sc
from cartwise.operators import seasonality as season
from cartwise.operators import shoppers as shop
from cartwise.operators import similarity as sim
from cartwise.sources.files import Stages
from cartwise.sources.tables import Tables


@dataclass(frozen=True)
class BusinessLists:
    """A caller's own lists, each in place of a default; repeated and unknown entries change nothing."""

    damped: DataFrame | None = None  # code: its similarity as a target is damped
    scope: DataFrame | None = None  # subcat: may be recommended
    blocked_anchors: DataFrame | None = None  # item: recommends nothing
    blocked_targets: DataFrame | None = None  # item: isn't recommended for another item


class cached_property(functools.cached_property):
    """A stage that is built once, also when branches of the run ask for it at the same time."""

    def __get__(self, run, owner=None):
        if run is None:
            return self
        with run.__dict__.setdefault("_locks", {}).setdefault(self.attrname, RLock()):
            return super().__get__(run, owner)


class ScoringRun:
    #: Whether the scores that are a maximum also name the bought code that they came from.
    with_anchors = True

    def __init__(self, spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                 lists: BusinessLists | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg or RunConfig()
        self.lists = lists or BusinessLists()
        self.t = Tables(spark, data_dir)
        self.stages = Stages(spark)
        self.keep = self.stages.keep
        # Joins on the shopper key then use the scores' partitioning by membership, and only the other side moves.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    def close(self) -> None:
        self.stages.close()

    def __enter__(self):
        return self

    def __exit__(self, *error) -> None:
        self.close()

    # Sales ---------------------------------------------------------------

    @cached_property
    def clean_store_sales(self) -> DataFrame:
        partition_by_size(self.t.store_sales)
        return sales.clean_store_sales(self.t.store_sales, self.cfg.non_merchandise)

    @cached_property
    def clean_online_sales(self) -> DataFrame:
        return sales.clean_online_sales(self.t.online_sales)

    @cached_property
    def unify_sales(self) -> DataFrame:
        return sales.unify_sales(self.clean_store_sales, self.clean_online_sales)

    @cached_property
    def credit_online_to_clubs(self) -> DataFrame:
        return sales.credit_online_to_clubs(self.clean_store_sales, self.clean_online_sales,
                                            self.cfg.fulfilment_clubs)

    @cached_property
    def item_taxonomy(self) -> DataFrame:
        return sales.item_taxonomy(self.t.item_master, self.cfg.catalog_ds)

    @cached_property
    def taxonomy_side(self) -> DataFrame:
        """The taxonomy as a join side: sent to the sales lines if it is small enough, so that they stay where they are."""
        kept = self.keep(self.item_taxonomy)
        return broadcast_if(kept, row_count_at_most(kept, self.cfg.broadcast_row_limit))

    @cached_property
    def item_catalog(self) -> DataFrame:
        return asm.item_catalog(self.t.item_master, self.cfg.catalog_ds)

    @cached_property
    def reclassify_sales(self) -> DataFrame:
        return sales.reclassify_sales(self.clean_store_sales, self.clean_online_sales, self.taxonomy_side)

    @cached_property
    def training_sales_subcat(self) -> DataFrame:
        return sales.training_sales_subcat(self.reclassify_sales, self.cfg.train_start, self.cfg.as_of)

    @cached_property
    def training_sales_item(self) -> DataFrame:
        return sales.training_sales_item(self.clean_store_sales, self.clean_online_sales,
                                         self.cfg.train_start, self.cfg.as_of)

    @cached_property
    def reminder_sales(self) -> DataFrame:
        return sales.reminder_sales(self.unify_sales, self.taxonomy_side, *self.cfg.reminder_windows)

    @cached_property
    def subcat_code_census(self) -> DataFrame:
        return sales.subcat_code_census(self.t.store_sales)

    @cached_property
    def sales_filter_volume(self) -> DataFrame:
        return sales.filter_volume(self.t.store_sales, self.t.online_sales, self.taxonomy_side,
                                   self.cfg.train_start, self.cfg.as_of, self.cfg.non_merchandise)

    @cached_property
    def daily_visits(self) -> DataFrame:
        return aff.daily_visits(self.training_sales_subcat, "subcat", self.cfg.as_of, self.cfg.tau_days)

    # Shoppers ------------------------------------------------------------

    @cached_property
    def eligible_primary_cards(self) -> DataFrame:
        return shop.eligible_primary_cards(self.t.memberships, self.t.cards, self.cfg.obsolete_cutoff,
                                           self.cfg.active_statuses)

    @cached_property
    def member_directory(self) -> DataFrame:
        return shop.member_directory(self.eligible_primary_cards)

    @cached_property
    def card_directory(self) -> DataFrame:
        return shop.card_directory(self.t.memberships, self.t.cards, self.cfg.obsolete_cutoff,
                                   self.cfg.active_statuses)

    @cached_property
    def active_members(self) -> DataFrame:
        return shop.active_members(self.eligible_primary_cards, self.cfg.active_statuses)

    # The visits are what is left of the sales; each kind is written once, so
    # membership and card outputs don't scan the sales again.

    @cached_property
    def subcat_visits(self) -> DataFrame:
        return self.keep(shop.distinct_visits(self.training_sales_subcat, "subcat"))

    @cached_property
    def item_visits(self) -> DataFrame:
        return self.keep(shop.distinct_visits(self.training_sales_item, "item"))

    @cached_property
    def attribute_to_membership(self) -> DataFrame:
        return shop.attribute_to_membership(self.subcat_visits, self.member_directory, "subcat")

    @cached_property
    def attribute_to_card(self) -> DataFrame:
        return shop.attribute_to_card(self.item_visits, self.card_directory, "item")

    @cached_property
    def attribute_keep_unknown(self) -> DataFrame:
        return shop.attribute_keep_unknown(self.subcat_visits, self.card_directory, "subcat")

    @cached_property
    def remap_replaced_cards(self) -> DataFrame:
        return shop.remap_replaced_cards(self.attribute_keep_unknown, self.t.card_map)

    # Affinity ------------------------------------------------------------

    # Affinities and deciles are each read several times (the decile histogram
    # and its join, the scoring fan-out and purchase removal), so they are
    # written once.

    def _affinity(self, visits, key):
        return self.keep(aff.decayed_affinity(visits, key, self.cfg.as_of, self.cfg.tau_days))

    def _deciles(self, affinity, key):
        return self.keep(aff.quantile_normalise(affinity, key, self.cfg.n_quantiles, materialize=self.keep))

    @cached_property
    def member_subcat_affinity(self) -> DataFrame:
        return self._affinity(self.attribute_to_membership, "subcat")

    @cached_property
    def cardholder_subcat_affinity(self) -> DataFrame:
        return self._affinity(self.remap_replaced_cards, "subcat")

    @cached_property
    def member_item_affinity(self) -> DataFrame:
        visits = shop.attribute_to_membership(self.item_visits, self.member_directory, "item")
        return self._affinity(visits, "item")

    @cached_property
    def cardholder_item_affinity(self) -> DataFrame:
        return self._affinity(self.attribute_to_card, "item")

    @cached_property
    def member_subcat_deciles(self) -> DataFrame:
        return self._deciles(self.member_subcat_affinity, "subcat")

    @cached_property
    def cardholder_subcat_deciles(self) -> DataFrame:
        return self._deciles(self.cardholder_subcat_affinity, "subcat")

    @cached_property
    def member_item_deciles(self) -> DataFrame:
        return self._deciles(self.member_item_affinity, "item")

    @cached_property
    def cardholder_item_deciles(self) -> DataFrame:
        return self._deciles(self.cardholder_item_affinity, "item")

    # Side inputs ---------------------------------------------------------

    @cached_property
    def weekday_profile(self) -> DataFrame:
        return season.weekday_profile(self.t.weekday_factors)

    @cached_property
    def monthly_subcat_profile(self) -> DataFrame:
        start, end = self.cfg.season_window
        return season.monthly_profile(season.seasonality_slice(self.t.subcat_seasonality, start, end), "subcat")

    @cached_property
    def similarity_slice(self) -> DataFrame:
        c = self.cfg
        return self.keep(sim.similarity_slice(self.t.subcat_similarity, c.similarity_ds, c.similarity_member_type,
                                              c.similarity_weights, c.similarity_region))

    @cached_property
    def scoring_edges(self) -> list[DataFrame]:
        """Rule-filtered edges in broadcast parts; the rules only take edges away."""
        return broadcast_parts(self.keep(self.rule_filtered_edges), "target", self.similarity_slice.count(),
                               self.cfg.broadcast_row_limit)

    @cached_property
    def item_scoring_edges(self) -> list[DataFrame]:
        edges = self.keep(self.anchor_seasonality_edges)
        return broadcast_parts(edges, "target", edges.count(), self.cfg.broadcast_row_limit)

    @cached_property
    def target_vocabulary(self) -> DataFrame:
        return sim.target_vocabulary(self.similarity_slice)

    @cached_property
    def damped_codes(self) -> DataFrame:
        if self.lists.damped is not None:
            return self.lists.damped
        return sim.default_damped_codes(self.similarity_slice, self.cfg.damped_categories)

    @cached_property
    def rule_filtered_edges(self) -> DataFrame:
        return sim.rule_filtered_edges(self.similarity_slice, self.damped_codes, self.cfg)

    @cached_property
    def cross_group_block(self) -> DataFrame:
        return sim.block_cross_group(self.rule_filtered_edges, self.cfg.dog_codes, self.cfg.cat_codes)

    @cached_property
    def target_seasonality_factor(self) -> DataFrame:
        return season.target_season_factor(self.target_vocabulary, self.monthly_subcat_profile,
                                           self.cfg.target_month)

    @cached_property
    def blocked_items(self) -> DataFrame:
        s = self.item_similarity_slice
        items = s.select(F.col("anchor").alias("item")).unionByName(s.select(F.col("target").alias("item")))
        return sim.blocked_items(items, self.cfg.blocked_item_modulus)

    @cached_property
    def item_similarity_slice(self) -> DataFrame:
        c = self.cfg
        return sim.item_slice(self.t.item_similarity, c.similarity_ds, c.similarity_region,
                              c.similarity_member_type)

    @cached_property
    def item_neighbours(self) -> DataFrame:
        anchors, targets = (self.blocked_items if own is None else own
                            for own in (self.lists.blocked_anchors, self.lists.blocked_targets))
        edges = sim.apply_blocklists(self.item_similarity_slice, anchors, targets, self.cfg.broadcast_row_limit)
        return sim.top_neighbours(edges, self.cfg.neighbours_k)

    @cached_property
    def anchor_seasonality_edges(self) -> DataFrame:
        factors = season.item_season_factors(self.t.item_seasonality, self.cfg.item_season_month)
        return season.apply_anchor_seasonality(self.item_neighbours, factors)

    @cached_property
    def subcat_idf(self) -> DataFrame:
        return sc.subcat_idf(self.member_subcat_affinity)

    # Subcategory scoring -------------------------------------------------

    def _subcat_scores(self, deciles, threshold, **kw) -> DataFrame:
        options = {"with_anchor": self.with_anchors, **kw}
        return sc.subcat_scores(deciles, self.scoring_edges, self.target_seasonality_factor, threshold,
                                limit=self.cfg.broadcast_row_limit, levels=self.cfg.n_quantiles, **options)

    @cached_property
    def expand_candidates(self) -> DataFrame:
        hist = sc.history(self.member_subcat_deciles, "subcat")
        cands = sc.expand_candidates(hist, self.scoring_edges)
        return cands.select(*SHOPPER, "anchor", "target", "v")

    @cached_property
    def top_candidates_per_anchor(self) -> DataFrame:
        hist = self.member_subcat_deciles.select(*SHOPPER, F.col("subcat").alias("anchor"), F.col("decile").alias("a"))
        return sc.top_candidates(hist, self.scoring_edges, 1, self.cfg.broadcast_row_limit)

    @cached_property
    def subcat_member_scores(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold)

    @cached_property
    def subcat_cardholder_scores(self) -> DataFrame:
        return self._subcat_scores(self.cardholder_subcat_deciles, self.cfg.cardholder_threshold)

    @cached_property
    def score_max(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, method="max")

    @cached_property
    def score_weighted_mean(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, method="weighted_mean",
                                   slice_code_set=sim.slice_codes(self.similarity_slice))

    @cached_property
    def score_smoothed_mean(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, method="weighted_mean", smooth=True,
                                   slice_code_set=sim.slice_codes(self.similarity_slice))

    @cached_property
    def score_idf_mean(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, method="idf_mean",
                                   idf=self.subcat_idf, slice_code_set=sim.slice_codes(self.similarity_slice))

    @cached_property
    def score_idf_max(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, method="idf_max",
                                   idf=self.subcat_idf)

    @cached_property
    def weight_by_target_idf(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold,
                                   target_idf=self.subcat_idf)

    @cached_property
    def keep_purchased(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, purchased="keep")

    # Preferences ---------------------------------------------------------

    @cached_property
    def reminder_visits(self) -> DataFrame:
        return self.keep(prefs.card_day_visits(self.reminder_sales))

    @cached_property
    def purchase_totals(self) -> DataFrame:
        attributed = prefs.attribute_visits(self.reminder_visits, self.member_directory, on_member_only=True)
        return prefs.purchase_totals(attributed, self.cfg.train_start)

    @cached_property
    def card_purchase_totals(self) -> DataFrame:
        attributed = prefs.attribute_visits(self.reminder_visits, self.card_directory, on_member_only=False)
        return prefs.purchase_totals(attributed, self.cfg.train_start)

    @cached_property
    def card_preference_lists(self) -> DataFrame:
        return prefs.preference_lists(self.card_purchase_totals)

    @cached_property
    def preference_lists(self) -> DataFrame:
        return prefs.preference_lists(self.purchase_totals)

    @cached_property
    def rank_shopper_items(self) -> DataFrame:
        return prefs.rank_shopper_items(self.purchase_totals)

    # Adjustments ---------------------------------------------------------

    @cached_property
    def scope(self) -> DataFrame:
        if self.lists.scope is not None:
            return self.lists.scope
        v = self.target_vocabulary
        return v.where(~code_prefix(F.col("target")).isin(list(self.cfg.out_of_scope_categories))).select(
            F.col("target").alias("subcat")
        )

    # The reminder bonus drops the winning anchor, so the adjusted scores are
    # computed without it.

    @cached_property
    def member_scores_for_adjustment(self) -> DataFrame:
        return self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold, with_anchor=False)

    @cached_property
    def cardholder_scores_for_adjustment(self) -> DataFrame:
        return self._subcat_scores(self.cardholder_subcat_deciles, self.cfg.cardholder_threshold, with_anchor=False)

    @cached_property
    def boost_reminders(self) -> DataFrame:
        return sc.boost_reminders(self.member_scores_for_adjustment, prefs.lapsed_codes(self.purchase_totals),
                                  self.cfg.reminder_bonus)

    @cached_property
    def scope_scores(self) -> DataFrame:
        return sc.scope_scores(self.boost_reminders, self.scope, self.cfg.broadcast_row_limit)

    @cached_property
    def adjusted_subcat_member_scores(self) -> DataFrame:
        return sc.scale_scores(self.keep(self.scope_scores), self.cfg.score_ceiling)

    @cached_property
    def adjusted_subcat_cardholder_scores(self) -> DataFrame:
        boosted = sc.boost_reminders(self.cardholder_scores_for_adjustment,
                                     prefs.lapsed_codes(self.card_purchase_totals), self.cfg.reminder_bonus)
        return sc.scale_scores(self.keep(sc.scope_scores(boosted, self.scope, self.cfg.broadcast_row_limit)), self.cfg.score_ceiling)

    @cached_property
    def active_member_scores(self) -> DataFrame:
        return feeds.active_member_scores(self.adjusted_subcat_member_scores, self.active_members)

    @cached_property
    def score_mean(self) -> DataFrame:
        return insp.score_mean({"member": self.adjusted_subcat_member_scores,
                                "cardholder": self.adjusted_subcat_cardholder_scores})

    @cached_property
    def score_distribution(self) -> DataFrame:
        return insp.exact_score_distribution(self.adjusted_subcat_member_scores, self.keep)

    @cached_property
    def approx_score_quartiles(self) -> DataFrame:
        return insp.approx_score_quartiles(self.adjusted_subcat_member_scores)

    # Assortment ----------------------------------------------------------

    @cached_property
    def club_availability(self) -> DataFrame:
        c = self.cfg
        return asm.club_availability(self.t.club_stock, self.t.item_master, c.stock_ds, c.catalog_ds,
                                     c.stock_exempt_categories, c.sellable_statuses)

    @cached_property
    def club_item_popularity(self) -> DataFrame:
        return asm.club_item_popularity(self.credit_online_to_clubs, self.taxonomy_side,
                                        self.cfg.train_start, self.cfg.as_of)

    @cached_property
    def rank_club_items(self) -> DataFrame:
        return asm.rank_club_items(self.club_item_popularity)

    @cached_property
    def rank_global_items(self) -> DataFrame:
        return asm.rank_global_items(self.club_item_popularity)

    @cached_property
    def best_available_item(self) -> DataFrame:
        return self.keep(asm.best_available_item(self.rank_club_items, self.club_availability))

    # Feeds ---------------------------------------------------------------

    @cached_property
    def shortlist(self) -> DataFrame:
        # By membership, as the feed and its documents need them: the scores then move once.
        return feeds.shortlist(self.adjusted_subcat_cardholder_scores.repartition("member"), self.cfg.shortlist_size)

    @cached_property
    def assign_club_item(self) -> DataFrame:
        return feeds.assign_club_item(self.adjusted_subcat_member_scores, self.member_directory,
                                      self.best_available_item, self.cfg.broadcast_row_limit)

    @cached_property
    def expand_club_items(self) -> DataFrame:
        return feeds.expand_club_items(self.adjusted_subcat_member_scores, self.member_directory,
                                       self.rank_club_items, self.club_availability)

    @cached_property
    def member_feed_rows(self) -> DataFrame:
        return feeds.feed_rows(self.assign_club_item, self.item_catalog, self.weekday_profile,
                               self.cfg.per_category_cap, self.cfg.feed_length, "subcat", self.cfg.broadcast_row_limit)

    @cached_property
    def explain_member_feed(self) -> DataFrame:
        ranked = feeds.ranked_recs(self.assign_club_item, self.item_catalog, self.cfg.per_category_cap,
                                   self.cfg.feed_length, "subcat", self.cfg.broadcast_row_limit)
        return feeds.explain_recommendations(ranked, self.subcat_member_scores, self.keep(feeds.purchase_habits(self.purchase_totals)),
                                             self.item_catalog, self.cfg.broadcast_row_limit)

    @cached_property
    def club_assortment_gaps(self) -> DataFrame:
        """What the feeds would hold if every club had everything, less what it has."""
        scored = self.adjusted_subcat_member_scores.withColumn("category", code_prefix(F.col("subcat")))
        wishes = feeds.diversify(scored, self.cfg.per_category_cap, self.cfg.feed_length,
                                 [F.col("score").desc(), F.col("subcat").asc()])
        clubs = self.member_directory.select(*SHOPPER, F.col("home_club").alias("club"))
        return asm.assortment_gaps(wishes.join(clubs, list(SHOPPER)), self.best_available_item, self.rank_club_items,
                                   self.t.club_stock, self.cfg.stock_ds)

    @cached_property
    def cardholder_feed_rows(self) -> DataFrame:
        assigned = feeds.assign_club_item(self.shortlist, self.card_directory, self.best_available_item,
                                          self.cfg.broadcast_row_limit)
        return feeds.feed_rows(assigned, self.item_catalog, self.weekday_profile,
                               self.cfg.per_category_cap, self.cfg.feed_length, "subcat", self.cfg.broadcast_row_limit)

    # Item grain ----------------------------------------------------------

    @cached_property
    def category_breadth(self) -> DataFrame:
        return sc.category_breadth(self.member_item_affinity, self.taxonomy_side)

    def _item_scores(self, affinity, deciles) -> DataFrame:
        breadth = sc.category_breadth(affinity, self.taxonomy_side)
        return sc.item_scores(deciles, self.item_scoring_edges, self.taxonomy_side, breadth)

    @cached_property
    def item_member_scores(self) -> DataFrame:
        return self._item_scores(self.member_item_affinity, self.member_item_deciles)

    @cached_property
    def item_cardholder_scores(self) -> DataFrame:
        return self._item_scores(self.cardholder_item_affinity, self.cardholder_item_deciles)

    @cached_property
    def item_feed_rows(self) -> DataFrame:
        recs = self.item_member_scores
        return feeds.feed_rows(recs, self.item_catalog, self.weekday_profile,
                               self.cfg.per_category_cap, self.cfg.feed_length, "item", self.cfg.broadcast_row_limit)

    # Inspection ----------------------------------------------------------

    def inspect_scores(self, member: int, n: int = 20) -> DataFrame:
        return insp.inspect_scores(self.adjusted_subcat_member_scores, member, n)

    def sample_member_preferences(self, members: DataFrame) -> DataFrame:
        return insp.sample_members(self.preference_lists, members)


class RankingRun(ScoringRun):
    """A run for which only the scores count, not the bought codes that they came from."""

    with_anchors = False


class ExplainedRun(ScoringRun):
    """A run that keeps the code behind each score, so that scores and reasons come from one fan-out."""

    @cached_property
    def subcat_member_scores(self) -> DataFrame:
        return self.keep(self._subcat_scores(self.member_subcat_deciles, self.cfg.member_threshold))

    @cached_property
    def member_scores_for_adjustment(self) -> DataFrame:
        return self.subcat_member_scores
