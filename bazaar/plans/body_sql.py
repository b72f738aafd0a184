"""DuckDB SQL text for decoding logged JSON bodies, used by the reference statements.

The statements read bodies with DuckDB's JSON functions: a body counts only
when it is a JSON object; a key matches exactly first, else ignoring case;
a missing or null value takes the field's default; a value of the wrong JSON
type rejects the request.
"""

from __future__ import annotations

#: JSON types each field kind accepts, as DuckDB's json_type reports them.
_ACCEPTS = {
    "string": "('VARCHAR')",
    "integer": "('BIGINT', 'UBIGINT')",
    "number": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
}
_DEFAULTS = {"string": "''", "integer": "0", "number": "0", "boolean": "false"}
_CASTS = {"string": "VARCHAR", "integer": "BIGINT", "number": "DECIMAL(12,2)", "boolean": "BOOLEAN"}


def decoded_requests_sql(method: str, routes: list[str], fields: dict[str, str]) -> str:
    """A SELECT of distinct requests with ``ok`` and one typed column per field.

    ``fields`` maps a name to ``string``, ``integer``, ``number`` or
    ``boolean``; a trailing ``?`` makes a missing or null value NULL.
    """
    route_list = ", ".join(f"'{r}'" for r in routes)
    keys = ",\n           ".join(
        f"COALESCE(list_filter(keys, lambda x: x = '{n}')[1], list_filter(keys, lambda x: lower(x) = '{n.lower()}')[1]) AS k_{n}"
        for n in fields)
    types = ",\n           ".join(
        f"CASE WHEN k_{n} IS NOT NULL THEN json_type(body, '$.\"' || k_{n} || '\"') END AS t_{n}" for n in fields)
    def check(n: str, k: str) -> str:
        ok = f"(t_{n} IS NULL OR t_{n} = 'NULL' OR t_{n} IN {_ACCEPTS[k.rstrip('?')]}"
        if k.rstrip("?") == "integer":
            # Integers must also fit a signed 64-bit value.
            ok += f" AND TRY_CAST(json_extract_string(body, '$.\"' || k_{n} || '\"') AS BIGINT) IS NOT NULL"
        return ok + ")"

    checks = " AND ".join(check(n, k) for n, k in fields.items())
    values = []
    for n, k in fields.items():
        base = k.rstrip("?")
        default = "NULL" if k.endswith("?") else _DEFAULTS[base]
        if base == "string":
            raw = f"json_extract_string(body, '$.\"' || k_{n} || '\"')"
        else:
            raw = f"CAST(json_extract(body, '$.\"' || k_{n} || '\"') AS {_CASTS[base]})"
        values.append(f"CASE WHEN t_{n} IS NULL OR t_{n} = 'NULL' THEN {default} ELSE {raw} END::{_CASTS[base]} AS {n}")
    value_list = ",\n           ".join(values)
    return f"""
    SELECT seq, received_at, path_key, ok, {", ".join(fields)} FROM (
    SELECT seq, received_at, path_key, keys IS NOT NULL AND {checks} AS ok,
           {value_list}
    FROM (
    SELECT *,
           {types}
    FROM (
    SELECT *,
           {keys}
    FROM (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
    FROM (SELECT DISTINCT ON (seq) * FROM api_requests WHERE method = '{method}' AND route IN ({route_list}))
    ))))
    """


def latest_accepted_sql(method: str, routes: list[str], fields: dict[str, str]) -> str:
    """Per path key, the values of the last accepted request and its arrival."""
    decoded = decoded_requests_sql(method, routes, fields)
    # Values ride in a struct: arg_max skips NULL values, but a NULL sent last must win.
    picks = ", ".join(f"arg_max({{'v': {n}}}, seq).v AS {n}" for n in fields)
    return f"SELECT path_key, {picks}, arg_max(received_at, seq) AS at FROM ({decoded}) WHERE ok GROUP BY path_key"
