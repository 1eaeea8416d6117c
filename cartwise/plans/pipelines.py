"""End-to-end recommendation pipelines: scores to published feeds.

Each pipeline writes its outputs under ``out_dir`` (replacing an earlier
run's) and returns the written documents, read back.

* ``recommend_subcat_members``: subcategory scores per membership, the
  nested JSON feed and the flat Ctrl-A feed of active memberships.
* ``recommend_subcat_cardholders``: the same per card, through the top-100
  shortlist, nested per membership.
* ``recommend_item_members`` and ``recommend_item_cardholders``: item-to-item
  recommendations, with no stock test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwise.operators import feeds
from cartwise.plans.run import ScoringRun, cached_property
from cartwise.sources import files


class FeedRun(ScoringRun):
    """A scoring run that also builds the item-grain cardholder feed."""

    @cached_property
    def item_cardholder_feed_rows(self) -> DataFrame:
        short = feeds.shortlist(self.item_cardholder_scores.withColumnRenamed("item", "subcat"),
                                self.cfg.shortlist_size).withColumnRenamed("subcat", "item")
        return feeds.feed_rows(short, self.item_catalog, self.weekday_profile, self.cfg.per_category_cap,
                               self.cfg.feed_length, "item", self.cfg.broadcast_row_limit)


def _publish(run: ScoringRun, docs: DataFrame, out_dir: str) -> DataFrame:
    path = f"{out_dir}/feed"
    files.write_json_feed(docs, path)
    return run.spark.read.schema(docs.schema).json(path)


def recommend_subcat_members(run: ScoringRun, out_dir: str) -> DataFrame:
    files.write_delimited(run.active_member_scores, f"{out_dir}/flat_feed")
    return _publish(run, feeds.nest_member_feed(run.member_feed_rows), out_dir)


def recommend_subcat_cardholders(run: ScoringRun, out_dir: str) -> DataFrame:
    return _publish(run, feeds.nest_cardholder_feed(run.cardholder_feed_rows), out_dir)


def recommend_item_members(run: ScoringRun, out_dir: str) -> DataFrame:
    return _publish(run, feeds.nest_member_feed(run.item_feed_rows), out_dir)


def recommend_item_cardholders(run: FeedRun, out_dir: str) -> DataFrame:
    return _publish(run, feeds.nest_cardholder_feed(run.item_cardholder_feed_rows), out_dir)
