"""A whole recommendation day: from raw tables to published feeds.

Finished outputs are kept when a stopped day is started again.  The
membership and the cardholder branch don't depend on each other and run side by side, each in its
own scheduler pool; with ``spark.scheduler.mode=FAIR`` they share the cluster
evenly.  When one fails, the other still publishes, and then the failure is
raised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import feeds, sales
from cartwise.operators import preferences as prefs
from cartwise.operators import shoppers as shop
from cartwise.plans.run import ScoringRun
from cartwise.sources import files


def write_missing(run: ScoringRun, base: str, outputs: dict[str, Callable[[], DataFrame]]) -> None:
    """Write each output that isn't finished yet as Parquet below ``base``, and continue the run from the copies.

    An output named like one of the run's stages takes its place.
    """
    for name, build in outputs.items():
        path = f"{base}/{name}"
        if not files.output_exists(run.spark, path):
            files.replace_output(build(), path)
        setattr(run, name, run.spark.read.parquet(path))


def side_inputs(run: ScoringRun, base: str) -> None:
    """Taxonomy, similarity slice, vocabulary and profiles; an empty slice fails before anything is scored."""
    names = ("item_taxonomy", "similarity_slice", "target_vocabulary", "monthly_subcat_profile", "weekday_profile")
    write_missing(run, base, {name: lambda name=name: getattr(run, name) for name in names})


def share_visits(runs: Sequence[ScoringRun]) -> None:
    """Let runs of neighbouring days, alike but for their run date, take their visits from one pass over the sales.

    A visit has its day, so each run reads those of its own windows.  The first
    run keeps the visits; close it last.
    """
    first, days = runs[0], [run.cfg for run in runs]
    lines = sales.training_sales_subcat(first.reclassify_sales, min(day.train_start for day in days),
                                        max(day.as_of for day in days))
    visits = first.keep(shop.distinct_visits(lines, "subcat"))
    reminders = first.keep(prefs.card_day_visits(sales.reminder_sales(
        first.unify_sales, first.taxonomy_side, *[window for day in days for window in day.reminder_windows])))
    for run, day in zip(runs, days):
        run.subcat_visits = visits.where(sales.in_window(day.train_start, day.as_of))
        run.reminder_visits = reminders.where(sales.in_any_window(day.reminder_windows))


DIMENSIONS = ("item_catalog", "club_availability", "member_directory", "card_directory", "rank_club_items",
              "preference_lists", "best_available_item")


def _publish(spark, path: str, write: Callable[[str], None]) -> None:
    if not files.output_exists(spark, path):
        write(path)


def side_by_side(spark: SparkSession, branches: dict[str, Callable[[], None]]) -> None:
    """Run the branches at the same time, each in the scheduler pool of its name; raise what failed when all have ended."""

    def in_pool(name: str, branch: Callable[[], None]) -> Callable[[], None]:
        def work() -> None:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            branch()

        return inheritable_thread_target(work)

    with ThreadPoolExecutor(len(branches)) as threads:
        ended = [threads.submit(in_pool(name, branch)) for name, branch in branches.items()]
    failures = [failure for each in ended if (failure := each.exception())]
    if failures:
        raise ExceptionGroup("a branch of the day failed", failures)


def run_day(run: ScoringRun, out_dir: str) -> DataFrame:
    """Do the whole day below ``out_dir`` and count what each of its seven outputs holds: (output, records)."""
    spark = run.spark
    side_inputs(run, f"{out_dir}/side_inputs")
    write_missing(run, f"{out_dir}/dimensions", {name: lambda name=name: getattr(run, name) for name in DIMENSIONS})

    def members() -> None:
        write_missing(run, f"{out_dir}/scores", {
            "adjusted_subcat_member_scores": lambda: run.adjusted_subcat_member_scores})
        _publish(spark, f"{out_dir}/member_feed", lambda path: files.write_json_feed(
            feeds.nest_member_feed(run.member_feed_rows), path))
        _publish(spark, f"{out_dir}/flat_feed", lambda path: files.write_delimited(run.active_member_scores, path))

    def cardholders() -> None:
        write_missing(run, f"{out_dir}/scores", {
            "adjusted_subcat_cardholder_scores": lambda: run.adjusted_subcat_cardholder_scores})
        _publish(spark, f"{out_dir}/cardholder_feed", lambda path: files.write_json_feed(
            feeds.nest_cardholder_feed(run.cardholder_feed_rows), path))

    side_by_side(spark, {"members": members, "cardholders": cardholders})
    tables = {"catalog": "dimensions/item_catalog", "club_items": "dimensions/best_available_item",
              "member_scores": "scores/adjusted_subcat_member_scores",
              "cardholder_scores": "scores/adjusted_subcat_cardholder_scores"}
    records = [(name, spark.read.parquet(f"{out_dir}/{path}").count()) for name, path in tables.items()]
    records += [(name, spark.read.text(f"{out_dir}/{name}").count()) for name in ("member_feed", "cardholder_feed", "flat_feed")]
    return spark.createDataFrame(records, "output string, records bigint")
