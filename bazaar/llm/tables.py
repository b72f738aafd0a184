"""Intermediate tables: written once to shared storage, then read back by every later step."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import prepare, scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder behind every table that ``saved`` has written in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's checkpoint folder and return the written table.

    This cuts the lineage: a lost executor costs a re-read of the files, not a
    second run of the steps before them, and later steps see fixed rows.  The
    shuffle files of those steps go as soon as the table is written.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned, once every step that reads them has been saved itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``: one Parquet file or a folder of them."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shuffle_partitions(df: DataFrame) -> int:
    """How many partitions the session deals a shuffle into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
