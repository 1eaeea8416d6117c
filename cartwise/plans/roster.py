"""Campaign roster scoring: a supplied roster of memberships with nested cards.

Purchases count for the roster's primary card when made during the
membership's lifetime (creation to obsolete date); scoring then follows the
membership pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwise.functions.columns import SHOPPER
from cartwise.operators import affinity as aff
from cartwise.operators import preferences as prefs
from cartwise.operators import scoring as sc
from cartwise.operators import shoppers as shop
from cartwise.plans.run import ScoringRun
from cartwise.sources.files import replace_output


def roster_card_rows(roster: DataFrame) -> DataFrame:
    return shop.explode_roster(roster)


def attribute_by_roster(run: ScoringRun, roster_cards: DataFrame) -> DataFrame:
    return shop.attribute_by_roster(run.subcat_visits, roster_cards, "subcat")


def roster_subcat_affinity(run: ScoringRun, roster_cards: DataFrame) -> DataFrame:
    return run.keep(aff.decayed_affinity(attribute_by_roster(run, roster_cards), "subcat", run.cfg.as_of,
                                            run.cfg.tau_days))


def roster_item_affinity(run: ScoringRun, roster_cards: DataFrame) -> DataFrame:
    visits = shop.attribute_by_roster(run.item_visits, roster_cards, "item")
    return run.keep(aff.decayed_affinity(visits, "item", run.cfg.as_of, run.cfg.tau_days))


def roster_subcat_scores(run: ScoringRun, roster_cards: DataFrame) -> DataFrame:
    """Scaled subcategory scores of the roster's primary cards."""
    cfg = run.cfg
    deciles = run.keep(aff.quantile_normalise(roster_subcat_affinity(run, roster_cards), "subcat",
                                                 cfg.n_quantiles, materialize=run.keep))
    scores = sc.subcat_scores(deciles, run.scoring_edges, run.target_seasonality_factor,
                              cfg.member_threshold, with_anchor=False, limit=cfg.broadcast_row_limit)
    attributed = prefs.attribute_visits_by_roster(run.reminder_visits, roster_cards)
    lapsed = prefs.lapsed_codes(prefs.purchase_totals(attributed, cfg.train_start))
    boosted = sc.boost_reminders(scores, lapsed, cfg.reminder_bonus)
    return sc.scale_scores(run.keep(sc.scope_scores(boosted, run.scope)), cfg.score_ceiling).select(
        *SHOPPER, "subcat", "score"
    )


def roster_item_scores(run: ScoringRun, roster_cards: DataFrame) -> DataFrame:
    """Item scores of the roster's primary cards, purchases removed."""
    affinity = roster_item_affinity(run, roster_cards)
    deciles = run.keep(aff.quantile_normalise(affinity, "item", run.cfg.n_quantiles, materialize=run.keep))
    breadth = sc.category_breadth(affinity, run.taxonomy_side)
    return sc.item_scores(deciles, run.item_scoring_edges, run.taxonomy_side, breadth)


def score_roster_subcat(run: ScoringRun, roster_cards: DataFrame, out_path: str) -> DataFrame:
    """Write the roster's scaled subcategory scores to ``out_path`` and return them as written."""
    replace_output(roster_subcat_scores(run, roster_cards), out_path)
    return run.spark.read.parquet(out_path)


def score_roster_item(run: ScoringRun, roster_cards: DataFrame, out_path: str) -> DataFrame:
    """Write the roster's item scores to ``out_path`` and return them as written."""
    replace_output(roster_item_scores(run, roster_cards), out_path)
    return run.spark.read.parquet(out_path)
