"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared once here and never inferred.  Tables are read as
Parquet by default; the column list of every reader is explicit, so Spark
prunes unused columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, DT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "store_sales": _schema(
        ("visit", L), ("club", I), ("item", L), ("household", L), ("member", L),
        ("card", I), ("category", I), ("subcategory", I), ("amount", D), ("qty", D),
        ("unit_price", D), ("unit_cost", D), ("sale_date", DT),
    ),
    "online_sales": _schema(
        ("order_id", S), ("item", L), ("member", L), ("card", I), ("category", I),
        ("subcategory", I), ("unit_price", D), ("qty", D), ("sale_date", DT),
    ),
    "memberships": _schema(
        ("member", L), ("created", DT), ("obsolete", DT), ("status", S),
        ("issuing_club", I), ("assigned_club", I), ("snapshot_begin", DT),
        ("snapshot_end", DT), ("current_flag", S), ("business_type", I), ("country", S),
    ),
    "cards": _schema(
        ("member", L), ("card", I), ("card_type", S), ("card_status", S),
        ("preferred_club", I), ("current_flag", S),
    ),
    "card_map": _schema(("member", L), ("created", DT), ("final_card", I), ("card", I)),
    "item_master": _schema(
        ("item", L), ("category", I), ("subcategory", I), ("shelf_number", L),
        ("description", S), ("product_description", S), ("product_id", S), ("ds", DT),
    ),
    "club_stock": _schema(("item", L), ("club", I), ("status", S), ("on_hand", D), ("ds", DT)),
    "subcat_similarity": _schema(
        ("anchor", S), ("target", S), ("sim", D), ("region", S), ("member_type", S),
        ("level", S), ("weights", S), ("ds", DT),
    ),
    "item_similarity": _schema(
        ("anchor", L), ("target", L), ("sim", D), ("region", S), ("member_type", S), ("ds", DT),
    ),
    "subcat_seasonality": _schema(("subcat", S), ("factor", D), ("month_start", DT)),
    "item_seasonality": _schema(("item", L), ("factor", D), ("month_start", DT)),
    "weekday_factors": _schema(("item", L), ("day", I), ("factor", D)),
}

STORE_COLUMNS = [f.name for f in SCHEMAS["store_sales"].fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
