"""Decoding of raw JSON request bodies into typed columns.

A request body is decoded the way the shop's handlers bind JSON to a form:

* the body must be a JSON object, else the request is rejected;
* keys match field names ignoring case (an exact-case key wins over others);
* unknown keys are ignored;
* a missing key or a JSON ``null`` gives the field's default;
* a value of the wrong JSON type, or too large for its column, rejects the whole request.

Everything runs as Spark SQL expressions over the ``VARIANT`` type, so there
is no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Field kinds and the JSON types they accept.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")

STRING = "string"            # JSON string; missing or null -> ''
OPT_STRING = "string?"       # JSON string; missing or null -> NULL
INTEGER = "integer"          # JSON integer; missing or null -> 0
NUMBER = "number"            # any JSON number, rounded to cents; missing or null -> 0.00
BOOLEAN = "boolean"          # JSON true/false; missing or null -> false
OPT_BOOLEAN = "boolean?"     # JSON true/false; missing or null -> NULL
OPT_INTEGER = "integer?"     # JSON integer; missing or null -> NULL


def body_object(body: Column | str) -> Column:
    """The body as ``MAP<STRING, VARIANT>``; NULL unless it parses as a JSON object."""
    col = F.col(body) if isinstance(body, str) else body
    return _as_map(col)


def _as_map(col: Column) -> Column:
    """The object in ``col`` as a map; NULL if anything but white space stands before or after it.

    The parser stops at the end of the first value.  Inside brackets and inside
    braces, whatever follows the object breaks at least one of the two.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))), "$", "array<variant>")
    alone = (F.size(listed) == 1) & F.try_parse_json(F.concat(F.lit('{"body":'), col, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_variant_get(F.get(listed, F.lit(0)), "$", "map<string,variant>"))


def field_value(obj: Column, name: str) -> Column:
    """The VARIANT under key ``name``, matched exactly first, then ignoring case."""
    exact = F.try_element_at(obj, F.lit(name))
    folded = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.coalesce(exact, F.try_element_at(folded, F.lit(1))["value"])


def _type_ok(vtype: Column, kind: str) -> Column:
    base = kind.rstrip("?")
    if base == STRING:
        return vtype == F.lit("STRING")
    if base == INTEGER:
        return vtype.isin(*_INTEGER_TYPES)
    if base == NUMBER:
        return vtype.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | vtype.startswith("DECIMAL")
    if base == BOOLEAN:
        return vtype == F.lit("BOOLEAN")
    raise ValueError(f"unknown field kind {kind!r}")


def _typed(value: Column, kind: str) -> Column:
    base = kind.rstrip("?")
    if base == STRING:
        return F.try_variant_get(value, "$", "string")
    if base == INTEGER:
        return F.try_variant_get(value, "$", "bigint")
    if base == NUMBER:
        return F.try_variant_get(value, "$", "decimal(38,10)").try_cast("decimal(12,2)")
    return F.try_variant_get(value, "$", "boolean")


def _default(kind: str) -> Column:
    if kind.endswith("?"):
        return F.lit(None)
    return {
        STRING: F.lit(""),
        INTEGER: F.lit(0).cast("bigint"),
        NUMBER: F.lit(0).cast("decimal(12,2)"),
        BOOLEAN: F.lit(False),
    }[kind]


_SQL_TYPES = {STRING: "string", INTEGER: "bigint", NUMBER: "decimal(12,2)", BOOLEAN: "boolean"}


def decode_body(body: Column | str, fields: dict[str, str]) -> Column:
    """Decode ``body`` into a struct of ``ok`` plus one typed column per field.

    ``fields`` maps a field name to its kind (``string``, ``string?``,
    ``integer``, ``integer?``, ``number``, ``boolean``, ``boolean?``).  A
    trailing ``?`` makes a missing or null value NULL instead of the zero
    value, which lets callers tell "not sent" from "sent".  ``ok`` is false
    when the body is not a JSON object or any field has the wrong JSON type;
    the typed fields are then NULL.
    """
    col = F.col(body) if isinstance(body, str) else body
    obj = _as_map(col)
    ok = obj.isNotNull()
    out: dict[str, Column] = {}
    for name, kind in fields.items():
        value = field_value(obj, name)
        vtype = F.schema_of_variant(value)
        absent = value.isNull() | (vtype == F.lit("VOID"))
        ok = ok & (absent | (_type_ok(vtype, kind) & _typed(value, kind).isNotNull()))
        sql_type = _SQL_TYPES[kind.rstrip("?")]
        out[name] = F.when(absent, _default(kind)).otherwise(_typed(value, kind)).cast(sql_type)
    parts = [ok.alias("ok")]
    for name, expr in out.items():
        parts.append(F.when(ok, expr).alias(name))
    return F.struct(*parts)


def body_present(body: Column | str, name: str) -> Column:
    """True when the body object carries a non-null value under ``name`` (any case)."""
    col = F.col(body) if isinstance(body, str) else body
    value = field_value(_as_map(col), name)
    return value.isNotNull() & (F.schema_of_variant(value) != F.lit("VOID"))


def decoded(df: DataFrame, fields: dict[str, str], body: str = "body", out: str = "b") -> DataFrame:
    """``df`` plus struct column ``out`` holding ``ok`` and the typed fields of ``body``.

    Same result as :func:`decode_body`, computed in stages (parse once, pick
    each field once, then check and type), so each body is parsed once per
    row however many fields it has.  Spark keeps the stages apart because
    re-inlining them would repeat the parse.
    """
    obj = "__jb_obj"
    staged = df.withColumn(obj, _as_map(F.col(body)))
    names = list(fields)
    staged = staged.select("*", *[field_value(F.col(obj), name).alias(f"__jb_v{i}") for i, name in enumerate(names)])
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"__jb_v{i}")).alias(f"__jb_t{i}") for i in range(len(names))])
    ok = F.col(obj).isNotNull()
    values = []
    for i, name in enumerate(names):
        kind = fields[name]
        value, vtype = F.col(f"__jb_v{i}"), F.col(f"__jb_t{i}")
        absent = value.isNull() | (vtype == F.lit("VOID"))
        ok = ok & (absent | (_type_ok(vtype, kind) & _typed(value, kind).isNotNull()))
        sql_type = _SQL_TYPES[kind.rstrip("?")]
        values.append(F.when(absent, _default(kind)).otherwise(_typed(value, kind)).cast(sql_type).alias(name))
    staged = staged.select("*", ok.alias("__jb_ok"), *[v.alias(f"__jb_x{i}") for i, v in enumerate(values)])
    struct = F.struct(F.col("__jb_ok").alias("ok"),
                      *[F.when(F.col("__jb_ok"), F.col(f"__jb_x{i}")).alias(name) for i, name in enumerate(names)])
    temps = [obj, "__jb_ok"] + [f"__jb_{p}{i}" for p in "vtx" for i in range(len(names))]
    return staged.withColumn(out, struct).drop(*temps)
