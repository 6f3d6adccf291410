"""Pieces of DuckDB SQL shared by the independent check queries that test the jobs.

The check SQL states each report independently of the Spark code, in plain
SQL over the same tables. DuckDB divides decimals as doubles, so rounding is
written in integer arithmetic: ``round_int(n, d)`` is ``n / d`` rounded to a whole
number, halves away from zero, NULL when ``d`` is 0.
"""

from __future__ import annotations


def round_int(num: str, den: str) -> str:
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def hundredths(integer_expr: str, decimal_type: str) -> str:
    """An integer count of hundredths as a decimal with two places."""
    return f"CAST(CAST(({integer_expr}) AS DECIMAL(38,0)) * 0.01 AS {decimal_type})"


def key(col: str) -> str:
    """Case- and accent-insensitive comparison key of a text column."""
    return f"lower(strip_accents({col}))"


def paise(expr: str) -> str:
    """A two-place decimal as an integer number of hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"
