"""Tests for histograms, medians, sessions, profiles and diffs, mostly against brute-force Python results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallypost.operators.compare import changed_keys, row_differences
from tallypost.operators.distribution import histogram, lower_median, survival_curve
from tallypost.operators.periods import active_per_day
from tallypost.operators.profile import profile_columns
from tallypost.operators.sessions import Measure, sessionize
from tests.comparing import collect_sorted_rows
from tests.made_up import at


def test_histogram_binning_is_exact_beyond_double_precision(frame):
    max_value = 3 * 2**60
    values = [0, 2**60 - 1, 2**60, max_value, max_value, None]
    counts = histogram(frame("value long", zip(values)), "value", 3).select(
        "bin", "row_count"
    )
    assert collect_sorted_rows(counts) == [(1, 2), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([-4, 2], [(1, -4, -2, 1), (2, -2, 0, 0), (3, 0, 2, 1)]),
        ([5, 5], [(1, 5, 5, 2)]),
        ([None], []),
    ],
    ids=["empty_bin", "equal_values", "no_values"],
)
def test_sparse_histograms(frame, values, bins):
    assert (
        collect_sorted_rows(histogram(frame("value long", zip(values)), "value", 3))
        == bins
    )


def test_lower_median_returns_lower_middle_value(frame):
    rng = random.Random(2)
    groups = {
        None: [rng.randrange(-(10**7), 10**7) for _ in range(1_000)],
        "tied": [rng.randrange(3) for _ in range(501)],
        "pair": [2**63 - 1, -(2**63)],
        "single": [4],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("valueless", None)]
    medians = lower_median(
        frame("key string, value long", rows), ["key"], "value", "median"
    )
    assert dict(collect_sorted_rows(medians)) == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


def test_survival_curve_keeps_rows_at_risk_until_censored(frame):
    df = frame(
        "age int, ended boolean",
        [(0, True), (1, False), (2, True), (2, False), (9, True)],
    )
    curve = survival_curve(df, [], col("age"), col("ended"), horizon=5)
    assert collect_sorted_rows(curve) == [
        (0, 5, 1, pytest.approx(4 / 5)),
        (2, 3, 1, pytest.approx(4 / 5 * 2 / 3)),
    ]


@pytest.mark.parametrize("least_rows", [1, 2])
@pytest.mark.parametrize(
    "max_gap",
    [timedelta(seconds=10), timedelta(seconds=14), timedelta(hours=5)],
    ids=str,
)
def test_sessionize_matches_brute_force_around_midnight(frame, max_gap, least_rows):
    rng = random.Random(3)

    def sample_timestamp_near_midnight(steps):
        return (
            at(rng.choice([0, 1e-6]), days=0.5)
            + rng.randrange(-steps, steps) * max_gap / 4
        )

    rows = [("hot", sample_timestamp_near_midnight(300)) for _ in range(300)]
    rows += [
        (str(rng.randrange(200)), sample_timestamp_near_midnight(10))
        for _ in range(600)
    ]
    runs = defaultdict(list)
    for key, timestamp in sorted(rows):
        if not runs[key] or timestamp - runs[key][-1][-1] > max_gap:
            runs[key].append([])
        runs[key][-1].append(timestamp)

    df = frame("key string, at timestamp", [*rows, ("a", None)])
    measures = {"size": Measure(F.count("*"), F.sum)}
    sessions = sessionize(
        df, ["key"], "at", max_gap, measures, having=f"size >= {least_rows}"
    )
    expected = [
        (key, run[0], run[-1], len(run))
        for key in runs
        for run in runs[key]
        if len(run) >= least_rows
    ]
    assert collect_sorted_rows(sessions) == expected


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("sizes", [(1, 1), (3, 1000)], ids=str)
@pytest.mark.parametrize(
    "max_gap", [timedelta(), timedelta(seconds=14), timedelta(minutes=59)], ids=str
)
def test_sessionize_applies_having_to_complete_sessions_around_epoch(
    request, frame, max_gap, sizes, hot
):
    if hot:
        request.getfixturevalue("small_keys_are_hot")
    rng, rows, expected = random.Random(4), [], []
    for key in ("a", None):
        timestamp = (
            datetime(1970, 1, 1, tzinfo=UTC) - 500 * max_gap - 20 * timedelta.resolution
        )
        for size in [600, *(rng.randint(1, 4) for _ in range(300))]:
            session_start = timestamp = timestamp + max_gap + timedelta.resolution
            rows.append((key, session_start))
            for _ in range(size - 1):
                timestamp += max_gap * rng.choice([0, 0.5, 1, 1])
                rows.append((key, timestamp))
            if sizes[0] <= size <= sizes[1]:
                expected.append((key, session_start, timestamp, size))

    rng.shuffle(rows)
    df = frame("key string, at timestamp", rows)
    measures = {"size": Measure(F.count("*"), F.sum)}
    sessions = sessionize(
        df,
        ["key"],
        "at",
        max_gap,
        measures,
        having=f"size BETWEEN {sizes[0]} AND {sizes[1]}",
    )
    assert collect_sorted_rows(sessions) == expected


def test_active_per_day_counts_entity_once_across_overlapping_periods(frame):
    def to_date(day):
        return day and date(2025, 1, day)

    periods = [
        ("a", 1, 1, 6),
        ("a", 1, 3, 4),
        ("a", 1, 5, 7),
        ("a", 2, 6, None),
        ("a", 3, 5, 3),
        (None, 4, None, 9),
    ]
    df = frame(
        "plan string, id int, first date, last date",
        [(*row[:2], *map(to_date, row[2:])) for row in periods],
    )
    active = collect_sorted_rows(
        active_per_day(df, "plan", "id", "first", "last", to_date(2), to_date(9))
    )
    assert [count for _, _, count in active] == [1, 1, 1, 1, 2, 1, 1] + [0] * 7


def test_profile_columns_returns_exact_counts(frame):
    df = frame(
        "text string, number int",
        [("a", 1), ("A", 1), ("  ", None), ("\U0001f600" * 3, None), (None, None)],
    )
    assert collect_sorted_rows(profile_columns(df)) == [
        ("number", 5, 3, 1, 0.4, None, None),
        ("text", 5, 1, 4, 0.8, 1, 3),
    ]


def test_row_differences_as_sets_and_as_multisets(frame):
    rng = random.Random(4)
    a, b = (
        [
            (rng.choice([None, *range(6)]), rng.choice([None, "", "x"]))
            for _ in range(25)
        ]
        for _ in "ab"
    )
    dfs = [frame("number int, text string", rows) for rows in (a, b)]
    directions = (("a_minus_b", a, b), ("b_minus_a", b, a))

    assert set(collect_sorted_rows(row_differences(*dfs))) == {
        (label, *row)
        for label, left, right in directions
        for row in set(left) - set(right)
    }
    assert set(collect_sorted_rows(row_differences(*dfs, multiset=True))) == {
        (label, *row, count_diff)
        for label, left, right in directions
        for row, count_diff in (Counter(left) - Counter(right)).items()
    }


def test_changed_keys_ignores_duplicates_and_null_keys(frame):
    old_df = frame("id int, text string", [(1, "a"), (2, "b"), (3, None), (None, "x")])
    new_df = frame(
        "id int, text string", [(1, "a"), (1, "a"), (3, None), (3, ""), (4, "d")]
    )
    assert collect_sorted_rows(changed_keys(old_df, new_df, "id")) == [
        (2, "removed", 1, 0),
        (3, "changed", 1, 2),
        (4, "added", 0, 1),
    ]
