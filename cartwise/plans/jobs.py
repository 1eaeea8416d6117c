"""The run's jobs as functions of a Spark session and a data folder.

Each function reads the input tables under ``data_dir`` and returns the
job's result as a DataFrame.  Jobs that write outputs put them under a folder
that stays the same between sessions (see
:func:`cartwise.sources.files.job_dir`), or under the one given, and return
what they wrote, read back.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.config import RunConfig, month_start, shift_years
from cartwise.functions.columns import decode_shopper_key, encode_shopper_key
from cartwise.operators import baskets
from cartwise.operators import scoring as sc
from cartwise.operators.feeds import MEMBER_DOCUMENT, feed_changes, nest_cardholder_feed, nest_member_feed
from cartwise.operators.inspection import sample_members
from cartwise.plans import affinity_table, backtest, daily, purchase_model
from cartwise.sources import files
from cartwise.sources.tables import table_path
from cartwise.streaming import sales_streams as streams
from cartwise.plans.run import BusinessLists, ExplainedRun, RankingRun, ScoringRun

# The membership used by the spot-check jobs unless another is given.
SPOT_CHECK_MEMBER = 70000000001


def _run(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> ScoringRun:
    return ScoringRun(spark, data_dir, cfg)


def _stage(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(_run(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"The run's ``{name}`` stage over the tables in ``data_dir``."
    return job


# Sales
clean_store_sales = _stage("clean_store_sales")
clean_online_sales = _stage("clean_online_sales")
unify_sales = _stage("unify_sales")
credit_online_to_clubs = _stage("credit_online_to_clubs")
reclassify_sales = _stage("reclassify_sales")
training_sales_subcat = _stage("training_sales_subcat")
training_sales_item = _stage("training_sales_item")
reminder_sales = _stage("reminder_sales")
subcat_code_census = _stage("subcat_code_census")
sales_filter_volume = _stage("sales_filter_volume")
daily_visits = _stage("daily_visits")
# Shoppers
eligible_primary_cards = _stage("eligible_primary_cards")
member_directory = _stage("member_directory")
card_directory = _stage("card_directory")
active_members = _stage("active_members")
attribute_to_membership = _stage("attribute_to_membership")
attribute_to_card = _stage("attribute_to_card")
attribute_keep_unknown = _stage("attribute_keep_unknown")
remap_replaced_cards = _stage("remap_replaced_cards")
# Affinity
member_subcat_affinity = _stage("member_subcat_affinity")
cardholder_subcat_affinity = _stage("cardholder_subcat_affinity")
member_item_affinity = _stage("member_item_affinity")
cardholder_item_affinity = _stage("cardholder_item_affinity")
affinity_deciles = _stage("member_subcat_deciles")
# Side inputs
weekday_profile = _stage("weekday_profile")
monthly_subcat_profile = _stage("monthly_subcat_profile")
item_taxonomy = _stage("item_taxonomy")
item_catalog = _stage("item_catalog")
similarity_slice = _stage("similarity_slice")
target_vocabulary = _stage("target_vocabulary")
rule_filtered_edges = _stage("rule_filtered_edges")
cross_group_block = _stage("cross_group_block")
item_neighbours = _stage("item_neighbours")
anchor_seasonality_edges = _stage("anchor_seasonality_edges")
subcat_idf = _stage("subcat_idf")
target_seasonality_factor = _stage("target_seasonality_factor")
# Assortment
club_availability = _stage("club_availability")
club_item_popularity = _stage("club_item_popularity")
rank_club_items = _stage("rank_club_items")
best_available_item = _stage("best_available_item")
rank_global_items = _stage("rank_global_items")
# Preferences
purchase_totals = _stage("purchase_totals")
preference_lists = _stage("preference_lists")
rank_shopper_items = _stage("rank_shopper_items")
# Scoring
expand_candidates = _stage("expand_candidates")
top_candidates_per_anchor = _stage("top_candidates_per_anchor")
subcat_member_scores = _stage("subcat_member_scores")
subcat_cardholder_scores = _stage("subcat_cardholder_scores")
score_max = _stage("score_max")
score_weighted_mean = _stage("score_weighted_mean")
score_smoothed_mean = _stage("score_smoothed_mean")
score_idf_mean = _stage("score_idf_mean")
score_idf_max = _stage("score_idf_max")
weight_by_target_idf = _stage("weight_by_target_idf")
keep_purchased = _stage("keep_purchased")
category_breadth = _stage("category_breadth")
item_member_scores = _stage("item_member_scores")
item_cardholder_scores = _stage("item_cardholder_scores")
# Adjustments and profiles
boost_reminders = _stage("boost_reminders")
scope_scores = _stage("scope_scores")
adjusted_subcat_member_scores = _stage("adjusted_subcat_member_scores")
adjusted_subcat_cardholder_scores = _stage("adjusted_subcat_cardholder_scores")
active_member_scores = _stage("active_member_scores")
score_mean = _stage("score_mean")
score_distribution = _stage("score_distribution")
approx_score_quartiles = _stage("approx_score_quartiles")
# Feeds
shortlist = _stage("shortlist")
assign_club_item = _stage("assign_club_item")
expand_club_items = _stage("expand_club_items")
club_assortment_gaps = _stage("club_assortment_gaps")
member_feed_rows = _stage("member_feed_rows")
cardholder_feed_rows = _stage("cardholder_feed_rows")
item_feed_rows = _stage("item_feed_rows")


def explain_member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each recommendation is in the membership feed: the bought code and item behind it, and whether it is a reminder."""
    return ExplainedRun(spark, data_dir).explain_member_feed


def member_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON-ready document per membership: its ordered top-30 recommendations."""
    return nest_member_feed(_run(spark, data_dir).member_feed_rows)


def cardholder_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per membership holding each card's ordered recommendations."""
    return nest_cardholder_feed(_run(spark, data_dir).cardholder_feed_rows)


def inspect_scores(spark: SparkSession, data_dir: str, member: int = SPOT_CHECK_MEMBER, n: int = 20) -> DataFrame:
    """One membership's best scaled subcategory scores, best first."""
    return _run(spark, data_dir).inspect_scores(member, n)


def sample_member_preferences(spark: SparkSession, data_dir: str, members: list[int] | None = None) -> DataFrame:
    """Preference lists of chosen memberships.

    By default: the spot-check membership, the ten smallest membership
    numbers of the directory, and one number that belongs to no membership.
    """
    run = _run(spark, data_dir)
    if members is None:
        chosen = spark.createDataFrame([(SPOT_CHECK_MEMBER,), (1,)], "member bigint").unionByName(
            run.member_directory.select("member").orderBy("member").limit(10)
        )
    else:
        chosen = spark.createDataFrame([(m,) for m in members], "member bigint")
    return run.sample_member_preferences(chosen)


def sample_feed_documents(spark: SparkSession, data_dir: str, members: list[int] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Look up chosen memberships in the published membership feed, which is published first if there is none.

    By default: the spot-check membership, the ten smallest numbers in the feed,
    and one number that belongs to no membership.
    """
    base = out_dir or files.job_dir(spark, "recommend_subcat_members", data_dir)
    if not files.output_exists(spark, f"{base}/feed"):
        recommend_subcat_members(spark, data_dir, base)
    feed = files.read_json(spark, f"{base}/feed", MEMBER_DOCUMENT)
    chosen = spark.createDataFrame([(m,) for m in members or (SPOT_CHECK_MEMBER, 1)], "member bigint")
    if members is None:
        number = F.col("membershipNumber").cast("bigint").alias("member")
        chosen = chosen.unionByName(feed.select(number).orderBy("member").limit(10))
    return sample_members(feed, chosen, "membershipNumber")


def shopper_key_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card directory's shopper keys encoded as text and decoded back."""
    d = _run(spark, data_dir).card_directory.select("member", "card", "created")
    keyed = d.withColumn("shopper_key", encode_shopper_key(F.col("member"), F.col("card"), F.col("created")))
    m2, c2, cr2 = decode_shopper_key(F.col("shopper_key"))
    return keyed.select("member", "card", "created", "shopper_key", m2.alias("member2"), c2.alias("card2"),
                        cr2.alias("created2"))


# Jobs that write ------------------------------------------------------------

def export_flat_feed(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the active memberships' flat feed as gzipped Ctrl-A text and read it back."""
    path = out_path or files.job_dir(spark, "export_flat_feed", data_dir)
    with _run(spark, data_dir) as run:
        files.write_delimited(run.active_member_scores, path)
    schema = T.StructType([
        T.StructField("member", T.LongType()), T.StructField("created", T.DateType()),
        T.StructField("subcat", T.StringType()), T.StructField("score", T.DoubleType()),
    ])
    return files.read_delimited_output(spark, path, schema)


def publish_feed_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish what changed in the membership feed since the day before, and return one row per changed member.

    Both days' feeds stay in the table ``feed``, a partition each.  Beside it,
    ``documents`` holds the whole new document of every added or replaced
    member, and ``removed`` the numbers of those that left.
    """
    base = out_dir or files.job_dir(spark, "publish_feed_changes", data_dir)
    cfg = RunConfig()
    with _run(spark, data_dir, cfg) as last, _run(spark, data_dir, replace(cfg, run_date=cfg.as_of)) as before:
        daily.share_visits([last, before])
        today, yesterday = [
            files.publish_partition(run.member_feed_rows, f"{base}/feed", "run_date", run.cfg.run_date.isoformat())
            for run in (last, before)]
    files.replace_output(feed_changes(today, yesterday), f"{base}/changes")
    changes = spark.read.parquet(f"{base}/changes")
    renewed = today.join(changes.where("action != 'remove'"), "member", "left_semi")
    files.write_json_feed(nest_member_feed(renewed), f"{base}/documents")
    files.replace_output(changes.where("action = 'remove'").select(F.col("member").cast("string")), f"{base}/removed", "text")
    return changes


def publish_item_affinity_partition(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write membership item deciles as this run's partition of the affinity table."""
    path = table or files.job_dir(spark, "item_affinity", data_dir)
    with _run(spark, data_dir) as run:
        return files.publish_partition(run.member_item_deciles, path, "run_date", run.cfg.run_date.isoformat())


def refresh_member_affinity(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Membership subcategory affinities of the run date, rolled forward from the day before.

    A new table first gets the day before as a whole; after that, a day reads
    only the sales that entered or left the training window.
    """
    path = table or files.job_dir(spark, "member_affinity", data_dir)
    cfg = RunConfig()
    if not files.partition_values(spark, f"{path}/catalog-{cfg.catalog_ds}/affinity", "run_date"):
        with _run(spark, data_dir, replace(cfg, run_date=cfg.as_of)) as yesterday:
            affinity_table.refresh_affinity(yesterday, path)
    with _run(spark, data_dir, cfg) as run:
        return affinity_table.refresh_affinity(run, path).drop("visits", "run_date")


def backfill_member_affinity(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fill the membership affinity table for the first of each of the twelve months up to the run date."""
    path = table or files.job_dir(spark, "monthly_member_affinity", data_dir)
    with _run(spark, data_dir) as run:
        last = month_start(run.cfg.run_date)
        months = [shift_years(last, -1 if m > last.month else 0).replace(month=m) for m in range(1, 13)]
        return affinity_table.backfill_affinity(run, sorted(months), path)


def prepare_shoppers_and_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run's dimensions and return the best available item per club and subcat.

    Each output is replaced whole, so a restart gives the same outputs as a
    clean run.  The returned rows are computed from the written ranks and
    availability.
    """
    from cartwise.operators.assortment import best_available_item as best

    base = out_dir or files.job_dir(spark, "prepare_shoppers_and_stock", data_dir)
    with _run(spark, data_dir) as run:
        for name in ("item_catalog", "club_availability", "member_directory", "card_directory", "rank_club_items",
                     "preference_lists"):
            files.replace_output(getattr(run, name), f"{base}/{name}")
    ranks = spark.read.parquet(f"{base}/rank_club_items")
    available = spark.read.parquet(f"{base}/club_availability")
    return best(ranks, available)


def refresh_side_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the run's side inputs under a run folder, skipping outputs already present.

    An empty similarity slice stops the run before anything is scored.
    Returns the target vocabulary as written.
    """
    with _run(spark, data_dir) as run:
        base = out_dir or files.job_dir(spark, f"side_inputs/{run.cfg.run_date.isoformat()}", data_dir)
        daily.side_inputs(run, base)
    return spark.read.parquet(f"{base}/target_vocabulary")


def card_preference_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each card's preference lists and return them as written."""
    path = out_dir or files.job_dir(spark, "card_preference_lists", data_dir)
    with _run(spark, data_dir) as run:
        files.replace_output(run.card_preference_lists, path)
    return spark.read.parquet(path)


def daily_recommendation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Do a whole recommendation day and count what each of its outputs holds."""
    with _run(spark, data_dir) as run:
        return daily.run_day(run, out_dir or files.job_dir(spark, f"daily/{run.cfg.run_date.isoformat()}", data_dir))


def supplied_list_feeds(spark: SparkSession, data_dir: str, damped: str, scope: str, blocked_anchors: str,
                        blocked_targets: str) -> DataFrame:
    """Both membership feeds of a campaign, stacked, with the caller's lists in place of the defaults.

    Each list is a text file with one code or item per line.
    """
    run = ScoringRun(spark, data_dir, lists=BusinessLists(
        damped=files.read_list(spark, damped, "code string"), scope=files.read_list(spark, scope, "subcat string"),
        blocked_anchors=files.read_list(spark, blocked_anchors, "item bigint"),
        blocked_targets=files.read_list(spark, blocked_targets, "item bigint")))
    return run.member_feed_rows.select(F.lit("subcat").alias("feed"), "*").unionByName(
        run.item_feed_rows.select(F.lit("item").alias("feed"), "*"))


# Inputs that the scoring jobs read, built from sales ---------------------------

def build_similarity_snapshot(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write a year's co-purchase similarity as a snapshot of the similarity table, and return it."""
    path = table or files.job_dir(spark, "basket_similarity", data_dir)
    with _run(spark, data_dir) as run:
        keys = run.keep(baskets.basket_keys(run.clean_store_sales, run.clean_online_sales, run.taxonomy_side,
                                            run.cfg.train_start, run.cfg.as_of))
        return files.publish_partition(baskets.basket_similarity(keys), path, "ds", run.cfg.as_of.isoformat()).drop("ds")


def build_calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and weekday factors from the twelve whole months before the run date."""
    run = _run(spark, data_dir)
    month = month_start(run.cfg.run_date)
    return baskets.calendar_factors(baskets.basket_keys(
        run.clean_store_sales, run.clean_online_sales, run.taxonomy_side, shift_years(month, -1), month - dt.timedelta(days=1)))


def backtest_scoring_methods(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Compare the scoring methods on the purchases of the month from ``run_date``.

    The catalog and the similarity snapshot are those of the day before.
    """
    eve = run_date - dt.timedelta(days=1)
    run = RankingRun(spark, data_dir, RunConfig(run_date=run_date, catalog_ds=eve, similarity_ds=eve))
    last = run_date.replace(day=calendar.monthrange(run_date.year, run_date.month)[1])
    return backtest.compare_methods(run, last)


def predict_new_purchases(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """How likely each membership is to newly buy each scored code in the month from ``run_date``, and whether it did.

    The chances are learned from the month before; no sale from ``run_date`` on plays a part in them.
    """
    eve = run_date - dt.timedelta(days=1)
    cfg = RunConfig(run_date=run_date, catalog_ds=eve, similarity_ds=eve)
    last = run_date.replace(day=calendar.monthrange(run_date.year, run_date.month)[1])
    with RankingRun(spark, data_dir, replace(cfg, run_date=month_start(eve))) as earlier:
        model = purchase_model.learn(earlier, eve)
    return purchase_model.predict(RankingRun(spark, data_dir, cfg), model, last)


# Streaming ------------------------------------------------------------------

def _stream_paths(data_dir: str):
    # A glob lets a single Parquet file act as the stream's source folder.
    return table_path(data_dir, "store_sales") + "*", table_path(data_dir, "online_sales") + "*"


def stream_member_subcat_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    base = files.job_dir(spark, "stream_member_subcat_affinity", data_dir)
    store, online = _stream_paths(data_dir)
    return streams.stream_member_subcat_affinity(
        spark, store, online, run.t.item_master, run.t.memberships, run.t.cards, f"{base}/affinity",
        f"{base}/checkpoint", run.cfg,
    )


def stream_club_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    base = files.job_dir(spark, "stream_club_item_popularity", data_dir)
    store, online = _stream_paths(data_dir)
    return streams.stream_club_item_popularity(spark, store, online, run.t.item_master, f"{base}/popularity",
                                               f"{base}/checkpoint", run.cfg)


def stream_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    base = files.job_dir(spark, "stream_daily_visits", data_dir)
    store, online = _stream_paths(data_dir)
    return streams.stream_daily_visits(spark, store, online, run.t.item_master, f"{base}/visits",
                                       f"{base}/checkpoint", run.cfg)


# Debugging ------------------------------------------------------------------

def trace_member_scoring(spark: SparkSession, data_dir: str, member: int = SPOT_CHECK_MEMBER) -> DataFrame:
    """Replay one membership through every item scoring stage, one row per stage row.

    Columns: stage, member, card, created, anchor, target, value.  The affinities
    and deciles are the run's own, and the stages after them are the steps of
    the scorer, taken over this membership's history alone.
    """
    run = _run(spark, data_dir)
    mine = F.col("member") == F.lit(member)
    none = F.lit(None).cast("bigint")

    def stage(name, df, anchor, target, value):
        return df.select(F.lit(name).alias("stage"), "member", "card", "created", anchor.alias("anchor"),
                         target.alias("target"), F.col(value).alias("value"))

    affinity, deciles = run.member_item_affinity.where(mine), run.member_item_deciles.where(mine)
    breadth = sc.category_breadth(affinity, run.taxonomy_side)
    out = stage("affinity", affinity, F.col("item"), none, "affinity").unionByName(
        stage("decile", deciles, F.col("item"), none, "decile"))
    for edges in run.item_scoring_edges:
        for name, df in sc.item_score_steps(sc.item_history(deciles), edges, run.taxonomy_side, breadth).items():
            fanned = name == "candidate"
            out = out.unionByName(stage(name, df, F.col("anchor") if fanned else none, F.col("target"),
                                        "v" if fanned else "score"))
    return out


# Pipelines ------------------------------------------------------------------

def _pipeline(name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        from cartwise.plans import pipelines

        with pipelines.FeedRun(spark, data_dir) as run:
            return getattr(pipelines, name)(run, out_dir or files.job_dir(spark, name, data_dir))

    job.__name__ = name
    job.__doc__ = f"Run the ``{name}`` pipeline over ``data_dir`` and return its published documents."
    return job


recommend_subcat_members = _pipeline("recommend_subcat_members")
recommend_subcat_cardholders = _pipeline("recommend_subcat_cardholders")
recommend_item_members = _pipeline("recommend_item_members")
recommend_item_cardholders = _pipeline("recommend_item_cardholders")


def item_cardholder_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked top-30 item recommendations per card, through the top-100 shortlist."""
    from cartwise.plans.pipelines import FeedRun

    return FeedRun(spark, data_dir).item_cardholder_feed_rows
