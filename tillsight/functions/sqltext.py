"""DuckDB SQL snippets mirroring the column expressions, for the check SQL
kept beside each job. They state the same rules in plain SQL so tests can
compare a Spark result with an independent computation."""

from __future__ import annotations


def title_sql(x: str) -> str:
    """Each space-separated word capitalised, the rest lower-cased, then trimmed."""
    return (f"trim(array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' '), ' ')")


def int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END)"


def double_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
            f"THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END)")


def date_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END)"


def money_sql(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,6))"


def r2_sql(x: str, places: int = 2) -> str:
    """Half-up rounding of an exact decimal, as a double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,6)), {places}) AS DOUBLE)"


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """Exact half-up rounding of num / den through 128-bit integers."""
    u = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    scale = 10 ** places
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({u}) * ((2 * abs({u}) * {scale} + {d}) // (2 * {d})) AS DOUBLE) / {scale} END)")


def key_hash_sql(key: str, seed: int) -> str:
    k = f"((({key}) % 1000003 + 1000003) % 1000003)"
    return f"((({k} * 48271 + {seed}) % 1000003 + 1000003) % 1000003)"
