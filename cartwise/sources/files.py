"""Sources and sinks: delimited text, JSON feeds, snapshot partitions and run folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CTRL_A = "\x01"


# Run folders ---------------------------------------------------------------

def output_root(spark: SparkSession) -> str:
    """The shared folder that outputs and stream progress stay in between sessions.

    This is the setting ``spark.checkpoint.dir``, or the folder given to
    ``setCheckpointDir``.  Only a local session with neither gets a fresh
    temporary folder, which then serves as its checkpoint folder too.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        # Each application gets a subfolder with a new name below the folder that was set.
        base = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="cartwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The application's own shared folder, for intermediate results."""
    output_root(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _place(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop knows them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


class Stages:
    """Intermediate results of one run, written as Parquet and deleted with it.

    What comes after a stage reads only the columns and rows it needs, and a
    lost executor costs a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder: str | None = None
        self.lock = Lock()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and continue from the written copy."""
        with self.lock:  # branches of a run may write at the same time
            if self.folder is None:
                self.folder = f"{shared_dir(self.spark)}/stages/{uuid.uuid4().hex}"
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the written copies; results that still read them can't be used any more."""
        if self.folder is not None:
            path, system = _place(self.spark, self.folder)
            system.delete(path, True)
            self.folder = None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and continue from the copy, which lasts as long as the application's shared folder."""
    return Stages(df.sparkSession).keep(df)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of one job's outputs over one data folder: the same in every session."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return f"{output_root(spark)}/cartwise/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, place.rstrip('/')).hex[:12]}"


def output_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark output (its _SUCCESS marker) exists at ``path``."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def put_in_place(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the output at ``path`` by what ``write`` writes to the folder it is given, once that is complete.

    Until then readers find the earlier output, also when the run is killed.
    That one is then moved into the folder ``_replaced`` beside it, which Spark's
    readers skip; delete it when you don't need it any more.  A failed write
    leaves nothing.
    """
    target, system = _place(spark, path)
    mark = uuid.uuid4().hex[:12]
    new, _ = _place(spark, f"{target.getParent()}/_next-{mark}")
    try:
        write(str(new))
    except BaseException:
        system.delete(new, True)
        raise
    moves = [(new, target)]
    if system.exists(target):
        aside, _ = _place(spark, f"{target.getParent()}/_replaced/{target.getName()}-{mark}")
        system.mkdirs(aside.getParent())
        moves.insert(0, (target, aside))
    for old, to in moves:
        if not system.rename(old, to):
            raise OSError(f"could not move {old} to {to}")


def replace_output(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the whole content of ``path``, replacing an earlier run's output once it is complete."""
    put_in_place(df.sparkSession, path, lambda new: df.write.format(fmt).save(new))


# Delimited text -------------------------------------------------------------

def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = CTRL_A) -> DataFrame:
    """Typed columns plus ``_ok`` from raw text lines (column ``value``).

    A line is well formed when it has exactly one field per schema column and
    every non-empty field parses as its declared type; empty fields are null.
    """
    names, count = [f.name for f in schema.fields], len(schema.fields)
    split = _evaluated_once(lines.select("value", F.split("value", _regex_literal(sep), -1).alias("_fields")), "_fields")
    texts = [F.nullif(F.get("_fields", F.lit(i)), F.lit("")) for i in range(count)]
    row = F.struct(*[(text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name)
                     for text, f in zip(texts, schema.fields)])
    typed = _evaluated_once(split.withColumn("_row", row), "_row")
    ok = F.size("_fields") == count
    for text, name in zip(texts, names):
        ok = ok & (text.isNull() | F.col(f"_row.{name}").isNotNull())
    return typed.select("value", *[F.col(f"_row.{name}") for name in names], F.coalesce(ok, F.lit(False)).alias("_ok"))


def _evaluated_once(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` as a value: what reads it several times, filters included, doesn't compute it anew."""
    return df.select(*[F.explode(F.array(column)).alias(column) if c == column else c for c in df.columns])


def _regex_literal(sep: str) -> str:
    """``sep`` as a pattern; one character stays short enough that Java splits without a regular expression."""
    return "".join(ch if ch.isalnum() else f"\\{ch}" for ch in sep)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = CTRL_A) -> DataFrame:
    """Headerless delimited text with a declared schema; lines that fail to parse are dropped."""
    parsed = parse_delimited(spark.read.text(path), schema, sep)
    return parsed.where("_ok").select(*[f.name for f in schema.fields])


def ingest_delimited(spark: SparkSession, path: str, schema: T.StructType, table_path: str,
                     quarantine_path: str, sep: str = CTRL_A) -> DataFrame:
    """Load delimited text into a typed Parquet table and quarantine malformed lines verbatim.

    Both outputs are replaced on a rerun.  Returns the written table.
    """
    parsed = parse_delimited(spark.read.text(path), schema, sep)
    replace_output(parsed.where("_ok").select(*[f.name for f in schema.fields]), table_path)
    replace_output(parsed.where(~F.col("_ok")).select("value"), quarantine_path, "text")
    return spark.read.schema(schema).parquet(table_path)


def write_delimited(df: DataFrame, path: str, sep: str = CTRL_A, compression: str | None = "gzip") -> None:
    """Headerless, unquoted delimited text; nulls are empty fields; dates are YYYY-MM-DD; spaces stay."""
    writer = df.write.option("sep", sep).option("header", False).option(
        "quote", "\u0000"
    ).option("escape", "\u0000").option("nullValue", "").option("emptyValue", "").option(
        "dateFormat", "yyyy-MM-dd"
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    put_in_place(df.sparkSession, path, writer.csv)


def read_delimited_output(spark: SparkSession, path: str, schema: T.StructType, sep: str = CTRL_A) -> DataFrame:
    return (
        spark.read.schema(schema).option("sep", sep).option("header", False).option("quote", "\u0000")
        .option("nullValue", "").option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path)
    )


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The distinct entries of a text file with one per line; ``column`` is their name and type."""
    name, kind = column.split()
    entry = F.trim("value")
    return spark.read.text(path).where(entry != "").select(entry.cast(kind).alias(name)).distinct()


# JSON feeds ----------------------------------------------------------------

def write_json_feed(df: DataFrame, path: str) -> None:
    """Gzipped JSON lines, null fields written out."""
    put_in_place(df.sparkSession, path, df.write.option("compression", "gzip").option("ignoreNullFields", False).json)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


# Snapshot tables -------------------------------------------------------------

def read_snapshot(df: DataFrame, column: str, value) -> DataFrame:
    """One partition of a snapshot table; a literal predicate prunes the scan."""
    return df.where(F.col(column) == F.lit(value))


def read_latest_snapshot(df: DataFrame, column: str, table_name: str, manifest: DataFrame | None = None) -> DataFrame:
    """The partition named for ``table_name`` in a (table_name, partition_column, partition_value)
    manifest, or else the newest partition.  Repeated rows stay repeated."""
    newest = df.select(F.max(column).alias("_v"))
    if manifest is None:
        chosen = newest
    else:
        named = manifest.where(
            (F.col("table_name") == table_name) & (F.col("partition_column") == column)
        ).select(F.col("partition_value").try_cast(df.schema[column].dataType).alias("_v"))
        has_named = named.select(F.count(F.lit(1))).scalar() > 0
        chosen = named.unionByName(newest.where(~has_named))
    return df.join(chosen.distinct(), F.col(column) == F.col("_v"), "left_semi")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that the table at ``path`` has partitions for; none if there is no table."""
    place, system = _place(spark, path)
    names = [each.getPath().getName() for each in system.listStatus(place)] if system.exists(place) else []
    return sorted(name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}="))


def publish_partition(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Write ``df`` as partition ``column = value`` of a table, keeping other partitions.

    The partition's own folder is replaced, so a rerun gives the same table,
    also when it has no rows.  Returns that partition as read back.
    """
    replace_output(df, f"{path}/{column}={value}")
    schema = T.StructType(df.schema.fields + [T.StructField(column, T.StringType(), True)])
    return df.sparkSession.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))
