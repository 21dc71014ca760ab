"""Load tables into a relational database and read them back over JDBC.

Each partition writes through its own connection, so the write is parallel; the table
is replaced, so a second load leaves one copy. A driver for the target database must be
on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               partitions: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df`` (types mapped by the JDBC dialect)."""
    out = df.repartition(partitions) if partitions else df
    out.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def load_star(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace each named table in the database, dimensions before the fact."""
    order = sorted(tables, key=lambda name: name == "t_transaction")
    for name in order:
        write_jdbc(tables[name], url, name, properties)
