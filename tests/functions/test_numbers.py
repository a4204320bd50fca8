"""Tests for arithmetic functions that handle nulls and division by zero."""

import pytest

from tallypost.functions.numbers import (
    floor_divide,
    format_percent,
    safe_add,
    safe_divide,
    width_bucket,
)


def test_safe_add_treats_null_as_zero(evaluate):
    assert evaluate(
        safe_add(["a", "b"]), "a int, b int", [(1, 2), (None, 2), (None, None)]
    ) == [3, 2, 0]


@pytest.mark.parametrize("columns", ["a", []])
def test_safe_add_requires_non_empty_list(columns):
    with pytest.raises(ValueError, match="list"):
        safe_add(columns)


def test_safe_divide_returns_null_for_zero_divisor(evaluate):
    rows = [(7, 2), (-7, 2), (7, 0), (None, 2), (7, None)]
    assert evaluate(safe_divide("a", "b"), "a int, b int", rows) == [
        3.5,
        -3.5,
        None,
        None,
        None,
    ]
    assert evaluate(safe_divide("a", "b", integral=True), "a int, b int", rows) == [
        3,
        -3,
        None,
        None,
        None,
    ]


def test_floor_divide_is_exact_at_int64_limits(evaluate):
    values = [-(2**63), -11, -10, -1, 0, 9, 2**63 - 1]
    assert evaluate(floor_divide("value", 10), "value long", values) == [
        value // 10 for value in values
    ]


def test_width_bucket_lower_bound_is_inclusive(evaluate):
    values = [-15.0, 0.0, 9.999, 10.0, 99.9, 100.0, 110.0, None]
    assert evaluate(width_bucket("value", 0, 100, 10), "value double", values) == [
        0,
        1,
        1,
        2,
        10,
        11,
        11,
        None,
    ]


def test_legacy_width_bucket_does_not_clamp_out_of_range_values(evaluate):
    bucket = width_bucket("value", 0, 100, 10, legacy=True)
    assert evaluate(bucket, "value double", [-15.0, 0.0, 10.0, 15.0, 110.0, None]) == [
        -1,
        1,
        2,
        2,
        12,
        None,
    ]


def test_format_percent_rounds_half_to_even(evaluate):
    rows = [(1, 8), (2, 3), (1, 800), (3, 800), (5, 5), (0, 0)]
    expected = ["12.50%", "66.67%", "0.12%", "0.38%", "100.00%", None]
    assert (
        evaluate(format_percent("part", "whole"), "part long, whole long", rows)
        == expected
    )
