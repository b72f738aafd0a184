"""Typed readers for the shop tables and raw inputs.

Tables live as one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``), or in a database reachable over JDBC.  Every
reader applies the declared schema from :mod:`bazaar.sources.schemas`; none
infers types from data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import prepare
from bazaar.sources.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order ``df``'s columns to the declared schema of ``name``."""
    schema = ALL_TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one shop table or raw input with its declared schema.

    ``fmt`` is ``parquet`` (the default), ``json`` (JSON lines), ``orc`` or
    ``csv``; the path is ``<root>/<name>.<fmt>`` for Parquet and
    ``<root>/<name>`` otherwise.  Parquet files are read with the declared
    schema, so a column the file lacks reads as NULL rather than failing late,
    and projection and filters reach the scan.
    """
    schema = ALL_TABLES[name]
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    return conform(reader.format(fmt).load(os.path.join(root, name)), name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a shop table from a database over JDBC, cast to the declared schema.

    Pass ``partition_column`` with bounds and ``num_partitions`` to split the
    scan into parallel range queries; without them the whole table is read by
    one task, which only suits small tables such as ``staff``.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, name, properties=props)
    return conform(df, name)


class ShopTables:
    """Lazy access to every table under one root folder, in a session made ready for the operators.

    ``ShopTables(spark, root).products`` reads ``products`` with its schema.
    Each access builds a fresh plan; Spark reuses nothing between them unless
    the caller caches.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        prepare(spark)
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.read(name)
        raise AttributeError(name)
