"""Structured Streaming versions of the affinity, popularity and daily visit jobs.

Sales arrive as files; the catalog, memberships and cards are static sides
of stream-static joins.  Progress and operator state live in the query's
checkpoint folder, so a restart resumes from the last committed batch:
deduplication state makes repeated or replayed lines count once, and the
aggregation state makes every committed line count exactly once.

Deduplication keys carry the sale date as event time with a watermark as
wide as the training window.  Lines outside the window are filtered before
the watermark is computed, so future-dated lines never advance it and no
in-window line is ever treated as too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import RunConfig
from cartwise.functions.columns import SHOPPER, decay_weight, from_units, weight_units
from cartwise.operators import sales as sl
from cartwise.operators import shoppers as shop
from cartwise.sources.tables import SCHEMAS


def _sales_streams(spark: SparkSession, store_path: str, online_path: str, max_files: int | None):
    def stream(name, path):
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)

    return stream("store_sales", store_path), stream("online_sales", online_path)


def _window_watermark(df: DataFrame, cfg: RunConfig) -> DataFrame:
    days = (cfg.as_of - cfg.train_start).days + 1
    return df.withColumn("_event", F.col("sale_date").cast("timestamp")).withWatermark("_event", f"{days} days")


def _training_lines(spark, store_path, online_path, items: DataFrame, cfg: RunConfig, max_files):
    store, online = _sales_streams(spark, store_path, online_path, max_files)
    taxonomy = sl.item_taxonomy(items, cfg.catalog_ds)
    reclassified = sl.reclassify_sales(sl.clean_store_sales(store, cfg.non_merchandise),
                                       sl.clean_online_sales(online), taxonomy)
    return sl.training_sales_subcat(reclassified, cfg.train_start, cfg.as_of)


def _run(query_writer, checkpoint: str, available_now: bool = True, batches: int | None = None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    q = writer.start()
    if batches is None:
        q.awaitTermination()
    else:
        while q.lastProgress is None or q.lastProgress["batchId"] < batches - 1:
            q.awaitTermination(0.2)
            if not q.isActive:
                break
        q.stop()
    return q


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_member_subcat_affinity(spark: SparkSession, store_path: str, online_path: str, items: DataFrame,
                                  memberships: DataFrame, cards: DataFrame, out_path: str, checkpoint: str,
                                  cfg: RunConfig | None = None, max_files: int | None = None,
                                  batches: int | None = None) -> DataFrame:
    """Keep membership subcategory affinities current as sales files arrive.

    After each batch the whole affinity table is rewritten at ``out_path``.
    Returns the table as read back.
    """
    cfg = cfg or RunConfig()
    lines = _training_lines(spark, store_path, online_path, items, cfg, max_files)
    directory = shop.member_directory(
        shop.eligible_primary_cards(memberships, cards, cfg.obsolete_cutoff, cfg.active_statuses)
    ).select("member", F.col("card").alias("_dcard"), "created")
    attributed = (
        lines.join(directory, "member", "inner")
        .where(F.col("sale_date") >= F.col("created"))
        .select("member", F.col("_dcard").alias("card"), "created", "subcat", "sale_date", "channel")
    )
    visits = _window_watermark(attributed, cfg).dropDuplicates(
        ["member", "card", "created", "subcat", "sale_date", "channel", "_event"]
    )
    units = weight_units(decay_weight(F.col("sale_date"), cfg.as_of, cfg.tau_days))
    affinity = visits.groupBy(*SHOPPER, "subcat").agg(F.sum(units).alias("_units")).select(
        *SHOPPER, "subcat", from_units(F.col("_units")).alias("affinity")
    )
    writer = affinity.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out_path))
    _run(writer, checkpoint, batches=batches)
    return spark.read.parquet(out_path)


def stream_club_item_popularity(spark: SparkSession, store_path: str, online_path: str, items: DataFrame,
                                out_path: str, checkpoint: str, cfg: RunConfig | None = None,
                                max_files: int | None = None, batches: int | None = None) -> DataFrame:
    """Keep club item line counts current as sales files arrive; every repeated line counts."""
    cfg = cfg or RunConfig()
    store, online = _sales_streams(spark, store_path, online_path, max_files)
    credited = sl.credit_online_to_clubs(sl.clean_store_sales(store, cfg.non_merchandise),
                                         sl.clean_online_sales(online), cfg.fulfilment_clubs)
    taxonomy = sl.item_taxonomy(items, cfg.catalog_ds)
    lines = sl.subcat_lines(sl.reclassify(credited, taxonomy), cfg.train_start, cfg.as_of)
    counts = lines.groupBy("club", "subcat", "item").agg(F.count(F.lit(1)).alias("lines"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out_path))
    _run(writer, checkpoint, batches=batches)
    return spark.read.parquet(out_path)


def stream_daily_visits(spark: SparkSession, store_path: str, online_path: str, items: DataFrame,
                        out_path: str, checkpoint: str, cfg: RunConfig | None = None,
                        max_files: int | None = None, batches: int | None = None) -> DataFrame:
    """Append each first-seen (member, card, subcat, day, channel) visit to a Parquet folder.

    The file sink commits each batch once, so replays after a restart add no
    duplicates.
    """
    cfg = cfg or RunConfig()
    lines = _training_lines(spark, store_path, online_path, items, cfg, max_files)
    keys = ["member", "card", "subcat", "sale_date", "channel"]
    visits = _window_watermark(lines.select(*keys), cfg).dropDuplicates([*keys, "_event"]).select(
        *keys, decay_weight(F.col("sale_date"), cfg.as_of, cfg.tau_days).alias("weight")
    )
    writer = visits.writeStream.outputMode("append").format("parquet").option("path", out_path)
    _run(writer, checkpoint, batches=batches)
    return spark.read.schema("member bigint, card int, subcat string, sale_date date, channel string, "
                             "weight double").parquet(out_path)
