"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=TOLERANCE)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            same(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right


def _row_sort_key(row: dict) -> list[str]:
    """Return a sort key that orders by non-float scalar columns first, then by rounded float columns."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value)
        for value in values
        if value is not None and not isinstance(value, (float, list, dict))
    ]
    return exact_values + [
        f"{value:.6f}" for value in values if isinstance(value, float)
    ]
