"""The shop's HTTP request log as batches of typed requests.

Each logged request is one row of ``api_requests``: arrival order ``seq``,
``received_at``, ``method``, route template, the route's one path parameter
``path_key``, the raw query string and the raw JSON body.  A row delivered
twice has the same ``seq``; every reader here keeps one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bazaar.functions.json_body import decoded
from bazaar.sources.schemas import API_REQUESTS


def requests_for(api_requests: DataFrame, method: str, routes: Sequence[str] | str) -> DataFrame:
    """Distinct requests of one method on one or more route templates.

    The method and route filters reach the Parquet scan before the
    de-duplication shuffle on ``seq``.
    """
    routes = [routes] if isinstance(routes, str) else list(routes)
    rows = api_requests.where((F.col("method") == method) & F.col("route").isin(routes))
    return rows.dropDuplicates(["seq"])


def with_body(requests: DataFrame, fields: dict[str, str], name: str = "b") -> DataFrame:
    """Add struct column ``name`` with ``ok`` and the typed body fields."""
    return decoded(requests, fields, "body", name)


INTEGER_KEY = r"^[+-]?[0-9]+\z"


def integer_key(path_key: str = "path_key") -> F.Column:
    """The path key as a BIGINT when it is a decimal integer, else NULL."""
    key = F.col(path_key)
    return F.when(key.rlike(INTEGER_KEY), key.try_cast("bigint"))


CORRUPT_COLUMN = "_corrupt_record"


def read_request_log(spark, path: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Read a raw request log of JSON lines; returns ``(requests, rejected)``.

    Each line is one request object with the ``api_requests`` fields.  Lines
    that are not JSON objects, or whose values do not fit the declared types,
    are kept aside in ``rejected`` (the raw line and its file position are
    all there is to go on) instead of failing the read.
    """
    schema = StructType(API_REQUESTS.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])
    raw = (spark.read.schema(schema).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).format(fmt).load(path))
    # Spark refuses queries that only touch the corrupt-record column of a raw
    # JSON scan, so the parsed rows are pinned before they are split.
    parsed = raw.checkpoint(eager=True)
    required = [f.name for f in API_REQUESTS.fields if not f.nullable]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    good = parsed.where(F.col(CORRUPT_COLUMN).isNull() & complete).drop(CORRUPT_COLUMN)
    bad = parsed.where(F.col(CORRUPT_COLUMN).isNotNull() | ~complete).select(
        F.coalesce(F.col(CORRUPT_COLUMN), F.to_json(F.struct(*[F.col(f.name) for f in API_REQUESTS.fields])))
        .alias("line"))
    return good, bad
