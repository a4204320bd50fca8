"""Tests that anomalies injected into synthetic traffic are detected and normal days are not flagged."""

import numpy as np
import pytest

from tallypost.plans.anomalies import detect_anomalous_days
from tests.comparing import collect_sorted_rows
from tests.made_up import START, at

NUM_DAYS = 60
BASELINE_VOLUMES = {1: 150, 2: 150, 3: 150, 4: 150, 5: 3, 6: 3, 7: 0.3}


def get_flagged_days(receipts, days, **options):
    flagged = collect_sorted_rows(
        detect_anomalous_days(receipts, at(days=days), **options).select(
            "number_id", "day", "anomalies"
        )
    )
    return {
        (number_id, (day - START.date()).days): anomalies
        for number_id, day, anomalies in flagged
    }


@pytest.fixture(scope="module")
def alarms(frame):
    rng = np.random.default_rng(7)
    rows = [(None, at(), "failed"), (1, None, "failed")]
    for number_id, baseline in BASELINE_VOLUMES.items():
        for day in range(NUM_DAYS):
            factor = {(1, 40): 3, (1, 45): 3, (2, 41): 0.2}.get(
                (number_id, day), 1 + day / 200
            )
            failure_rate = 0.4 if (number_id, day) == (3, 42) else 0.03
            volume = (
                0 if number_id == 5 and day >= 50 else rng.poisson(baseline * factor)
            )
            statuses = np.where(rng.random(volume) < failure_rate, "failed", "sent")
            rows += [(number_id, at(days=day), str(status)) for status in statuses]
    return get_flagged_days(
        frame("number_id long, inserted_at timestamp, status string", rows), NUM_DAYS
    )


def test_spike_does_not_mask_later_spike(alarms):
    assert alarms[1, 40] == alarms[1, 45] == ("volume_spike",)


def test_distinguishes_volume_drop_from_failure_surge(alarms):
    assert alarms[2, 41] == ("volume_drop",)
    assert alarms[3, 42] == ("failure_surge",)


def test_flags_low_volume_number_after_several_inactive_days(alarms):
    assert (5, 50) not in alarms
    assert alarms[5, NUM_DAYS - 1] == ("silence",)


def test_random_noise_and_slow_growth_are_not_flagged(alarms):
    injected = {
        (1, 40),
        (1, 45),
        (2, 41),
        (3, 42),
        *((5, day) for day in range(50, NUM_DAYS)),
    }
    assert set(alarms) <= injected


def test_regular_weekend_inactivity_is_not_flagged(frame):
    rng = np.random.default_rng(12)
    weekdays = [at(days=day) for day in range(NUM_DAYS) if at(days=day).weekday() < 5]
    rows = [
        (1, timestamp, "sent")
        for timestamp in weekdays
        for _ in range(rng.poisson(100))
    ]
    assert not get_flagged_days(
        frame("number_id long, inserted_at timestamp, status string", rows), NUM_DAYS
    )


@pytest.fixture(scope="module")
def office_hours(frame):
    """Return an anomaly detector for a null number_id with about 1,000 receipts per weekday, scaled by daily factors."""

    def detect_anomalies(factors, days=NUM_DAYS, extra_rows=()):
        rng = np.random.default_rng(3)
        volumes = {
            day: rng.poisson(1000 * factors.get(day, 1))
            for day in range(NUM_DAYS)
            if day % 7 < 5
        }
        rows = [
            (None, at(days=day), "sent", int(volume)) for day, volume in volumes.items()
        ]
        counts = frame(
            "number_id long, inserted_at timestamp, status string, tally long",
            [*rows, *extra_rows],
        )
        return {
            day: anomalies
            for (_, day), anomalies in get_flagged_days(
                counts, days, count="tally"
            ).items()
        }

    return detect_anomalies


def test_weekend_inactivity_does_not_mask_outage_or_spike(office_hours):
    expected = {**dict.fromkeys([36, 37, 38], ("volume_drop",)), 50: ("volume_spike",)}
    assert office_hours({36: 0, 37: 0, 38: 0, 50: 5}) == expected


def test_future_dates_and_invalid_counts_do_not_affect_detection(office_hours):
    invalid_rows = [
        (None, at(days=4000), "sent", 1),
        (None, at(days=44), "sent", -900),
        (None, at(days=45), "sent", None),
    ]
    assert office_hours({50: 5}, extra_rows=invalid_rows) == {50: ("volume_spike",)}


def test_inactive_number_stays_flagged(office_hours):
    flagged_days = office_hours({}, days=400)
    assert all("silence" in flagged_days[day] for day in range(NUM_DAYS + 10, 400))
