"""Tests for filtering a table by a set of IDs."""

import pytest

from tallypost.operators import spans
from tests.comparing import get_physical_plan, collect_sorted_rows

TARGET_KEYS = [-(2**63), *(number << 30 for number in range(1, 100)), 2**62]
OTHER_KEYS = [(number << 30) + 1 for number in range(100)] + [2**61]


@pytest.fixture
def narrowed(frame):
    def filter_by_ids(target_ids):
        return spans.build_id_range_filter(
            frame("id long", zip(target_ids)), "id"
        ).narrow(df, "key")

    df = frame("key long", zip([*TARGET_KEYS, *OTHER_KEYS, None]))
    return filter_by_ids


@pytest.mark.parametrize(
    "wanted",
    [TARGET_KEYS, [*TARGET_KEYS, None], [None], []],
    ids=["ids", "with_null", "null", "none"],
)
def test_small_id_set_is_matched_exactly(narrowed, wanted):
    assert collect_sorted_rows(narrowed(wanted * 2)) == list(zip(wanted))


def test_large_id_set_skips_broadcast_and_returns_superset(narrowed, monkeypatch):
    monkeypatch.setattr(spans, "MAX_BROADCAST_IDS", len(TARGET_KEYS) - 1)
    filtered_df = narrowed(TARGET_KEYS)
    assert "Broadcast" not in get_physical_plan(filtered_df)
    assert (
        set(zip(TARGET_KEYS))
        < set(collect_sorted_rows(filtered_df))
        < set(zip(TARGET_KEYS + OTHER_KEYS[:-1]))
    )
