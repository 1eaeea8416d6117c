"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwise.sources.files import shared_dir

#: White space that separates words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
#: Terms that a task counts before it passes them on.
MOST_TERMS = 400_000
TEXTS_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and continue from the copy.

    Used where a result is read more than once.  A lost executor then costs a
    re-read, not a recomputation.  The copies lie below the application's
    checkpoint folder and go with it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame, place: str) -> DataFrame:
    """``df`` with each row's number in the order in which its Parquet files were written, in the column ``place``.

    Spark reads files by size, so the order of rows alone is lost when a sorted
    table has more than one.  A table that isn't read from files is numbered as it stands.
    """
    try:
        rows = df.withColumns({"_file": df.metadataColumn("_metadata")["file_name"], "_row": df.metadataColumn("_metadata")["row_index"]})
    except AnalysisException:
        return df.withColumn(place, F.monotonically_increasing_id())
    # part-<task>-<id>.c<file of the task>: both numbers can outgrow their leading zeros.
    task, nth = (F.regexp_extract("_file", p, 1).try_cast("long") for p in (r"^part-(\d+)", r"[.-]c(\d+)\."))
    files = rows.groupBy("_file").agg((F.max("_row") + 1).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(task, nth, "_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))  # one row a file
    numbered = rows.join(F.broadcast(starts), "_file").withColumn(place, F.col("_start") + F.col("_row"))
    return numbered.select(*[c for c in df.columns if c != place], place)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of ``key`` as text falls in ``fold`` of ``folds``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def small_batches() -> None:
    """Have tasks pass texts to Python a thousand at a time: those of a default batch can be too long for memory."""
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, str(TEXTS_PER_BATCH))


def text_udf(returns: str) -> Callable:
    """A pandas UDF over texts, in small batches."""
    small_batches()
    return F.pandas_udf(returns)


def count_terms(texts: DataFrame, split: Callable, kind: str = "string", text: str = "text") -> DataFrame:
    """(term, n) over all of ``texts``, whose terms are what ``split`` lists for each; ``kind`` is their type.

    Every task sums its own terms first, in bounded memory.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for each in batch["text"]:
                counts.update(split(each))
                if len(counts) > MOST_TERMS:
                    yield pd.DataFrame({"term": [*counts], "n": [*counts.values()]})
                    counts.clear()
        yield pd.DataFrame({"term": [*counts], "n": [*counts.values()]})

    small_batches()
    each = texts.select(F.col(text).alias("text")).mapInPandas(count, f"term {kind}, n bigint")
    return each.groupBy("term").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` whose ``n`` reaches some value, the least with no more than ``most`` such rows.

    Values within a tenth of each other may be taken as equal.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    room, least = most, 1 << 30
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # 512 steps at most
        if r["count"] > room:
            break
        room, least = room - r["count"], r["step"]
    return counts.where(step >= least)
