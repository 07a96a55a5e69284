"""Small helpers that spell out DuckDB expected-result queries over many columns."""

from __future__ import annotations


def q(name: str) -> str:
    """Double-quote an identifier for DuckDB."""
    return '"' + name.replace('"', '""') + '"'


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def strip_ws(expr: str) -> str:
    """DuckDB spelling of trimming any white space at both ends."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def parse_decimal(expr: str) -> str:
    """DuckDB spelling of reading trimmed decimal text as double, else NULL."""
    t = strip_ws(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def normalize_name(expr: str) -> str:
    """DuckDB spelling of the institution name key."""
    collapsed = f"regexp_replace({strip_ws(expr)}, '\\s+', ' ', 'g')"
    return f"regexp_replace(lower({collapsed}), '^the ', '')"
