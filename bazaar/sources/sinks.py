"""Writers for shop tables: new folders of Parquet, JSON documents, or a database.

Parquet tables support no UPDATE or DELETE, so every change is written as a
complete new version of the table to a new folder; a rerun writes the same
folder again with the same content, so nothing is appended twice.  Database
targets take appends (inserts) or overwrites (truncate and insert, which is
how deletes reach them).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from bazaar.sources.schemas import ALL_TABLES
from bazaar.sources.tables import conform


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as shop table ``name`` under ``root`` with its declared schema.

    Returns the path written.  ``overwrite`` replaces an earlier attempt of
    the same job at the same folder; pass ``errorifexists`` to refuse.
    """
    path = os.path.join(root, f"{name}.parquet")
    typed = conform(df, name) if name in ALL_TABLES else df
    typed.write.mode(mode).parquet(path)
    return path


def write_jdbc(
    df: DataFrame, url: str, name: str, mode: str = "append", properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to table ``name`` over JDBC.

    ``append`` inserts the rows; ``overwrite`` truncates the table (keeping its
    definition) and inserts the given rows, which is how a table with rows
    deleted or changed reaches the database.  Each Spark partition writes over
    its own connection in batches of ``batch_size`` rows.
    """
    typed = conform(df, name) if name in ALL_TABLES else df
    writer = typed.write.mode(mode).option("batchsize", str(batch_size))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, name, properties=dict(properties or {}))
