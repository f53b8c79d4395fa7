"""Builders for reference SQL (DuckDB dialect) stating what several reports return.

The statements read views named after the raw tables and are used by the
tests to check the Spark jobs on real data.  They are plain SQL over the
declared schemas: one ``SELECT`` per table and column, stacked with
``UNION ALL``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tabforge.sources.tables import KEYS, LABEL, SCHEMAS, TABLES

SENTINEL_LIST = "('XNA', 'Unknown', 'Maternity leave')"


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def missing(table: str, column: str) -> str:
    dtype = SCHEMAS[table][column].dataType
    c = quote(column)
    return f"({c} IS NULL OR isnan({c}))" if isinstance(dtype, T.DoubleType) else f"({c} IS NULL)"


def clean_value(table: str, column: str) -> str:
    """The column as double with NaN read as null."""
    c = quote(column)
    if isinstance(SCHEMAS[table][column].dataType, T.DoubleType):
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return f"CAST({c} AS DOUBLE)"


def strings(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


def numerics(table: str, skip_keys: bool = False) -> list[str]:
    out = [f.name for f in SCHEMAS[table].fields if not isinstance(f.dataType, T.StringType)]
    if skip_keys:
        out = [c for c in out if c not in KEYS[table] and c != LABEL]
    return out


def union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def per_table_column(build, kind: str, tables=TABLES, skip_keys: bool = False) -> str:
    parts = []
    for t in tables:
        cols = strings(t) if kind == "string" else numerics(t, skip_keys) if kind == "numeric" else [
            f.name for f in SCHEMAS[t].fields]
        parts += [build(t, c) for c in cols]
    return union(parts)


def clean_long_sql(table: str, id_col: str, threshold: float, policy: str, fit_table: str | None = None) -> str:
    """Long-format cleaned rows of ``table`` (fitted on ``fit_table``, by default itself)."""
    fit = fit_table or table
    parts = []
    for c in numerics(fit, skip_keys=True):
        v = clean_value(fit, c)
        stats = (f"(SELECT count(*) AS n, count(*) FILTER (WHERE {missing(fit, c)}) AS m, avg({v}) AS a "
                 f"FROM {fit})")
        vt = clean_value(table, c)
        parts.append(
            f"SELECT {quote(id_col)} AS {id_col}, {text(c)} AS feature, coalesce({vt}, s.a) AS value "
            f"FROM {table}, {stats} s WHERE s.m < {threshold} * s.n")
    for c in strings(fit):
        q = quote(c)
        mode = (f"(SELECT {q} FROM {fit} WHERE {q} IS NOT NULL GROUP BY {q} "
                f"ORDER BY count(*) DESC, {q} LIMIT 1)")
        nulls = f"(SELECT count(*) FILTER (WHERE {q} IS NULL) FROM {fit})"
        rows = f"(SELECT count(*) FROM {fit})"
        replace = {"always": "TRUE", "never": "FALSE", "if_no_nulls": f"({nulls} = 0)"}[policy]

        def cleaned(src: str) -> str:
            filled = f"(CASE WHEN {src}.{q} IS NULL AND {nulls} < {threshold} * {rows} THEN {mode} ELSE {src}.{q} END)"
            return f"(CASE WHEN {replace} AND {filled} IN {SENTINEL_LIST} THEN {mode} ELSE {filled} END)"

        levels = f"(SELECT DISTINCT {cleaned('f')} AS level FROM {fit} f WHERE {cleaned('f')} IS NOT NULL)"
        parts.append(
            f"SELECT r.{quote(id_col)} AS {id_col}, {text(c + '_')} || l.level AS feature, "
            f"CASE WHEN {cleaned('r')} = l.level THEN 1.0 ELSE 0.0 END AS value "
            f"FROM {table} r, {levels} l")
    return union(parts)
