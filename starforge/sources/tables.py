"""Reading staged sheets and writing tables: scans, replaces, typed creates and inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of a stored Parquet table; projections and filters prune it later."""
    return spark.read.parquet(path)


def read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staged table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table's rows and schema; repeatable, no index column."""
    df.write.mode("overwrite").parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Declare an empty typed table at ``path`` (an empty Parquet folder carrying the schema)."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def align_to_schema(df: DataFrame, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Match a result to a target by position over ``columns`` (all target columns by default).

    Omitted target columns become NULL; values are cast to the target types.
    """
    names = list(columns) if columns else [f.name for f in schema.fields]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(names)} columns")
    renamed = df.toDF(*names)
    return renamed.select(*[
        (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def insert_select(df: DataFrame, path: str, schema: T.StructType, columns: Sequence[str] | None = None) -> None:
    """Append a query result to a table, matched by position to a column list."""
    align_to_schema(df, schema, columns).write.mode("append").parquet(path)


def insert_values(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], rows: list[tuple]) -> None:
    """Append literal rows; omitted columns are NULL and values are coerced to the column types."""
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                 T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    insert_select(text, path, schema, columns)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; inner spaces and values are untouched.

    Raises when two names become equal, since the load could not tell them apart.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)
