"""Last known positions and parking peaks across days, on flights made up for the test."""

from __future__ import annotations

import datetime

import pytest

from flightstats.operators import positions

COLUMNS = (
    "record_id long, TAIL_NUM string, YEAR int, MONTH int, DAY_OF_MONTH int, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, CRS_DEP_TIME int,"
    " DEP_DELAY double, ACTUAL_ELAPSED_TIME double, CANCELLED double, DIVERTED double"
)


def _leg(record_id, day, clock, origin, dest, elapsed=60.0, tail="N1", delay=0.0, diverted=0.0):
    return (record_id, tail, 2026, 1, day, origin, dest, clock, delay, elapsed, 0.0, diverted)


@pytest.fixture(params=[1440, 7, 100_000])
def slot(request, monkeypatch):
    """Results don't depend on how the time is cut."""
    monkeypatch.setattr(positions, "SLOT_MINUTES", request.param)


def test_last_position_reaches_back_over_days(spark, slot):
    legs = [
        _leg(1, 1, 800, 10, 20),
        _leg(2, 9, 900, 20, 30),
        _leg(3, 9, 1000, 40, 50),  # leaves at the minute record 2 arrives elsewhere
        _leg(4, 9, 1200, 50, 60, elapsed=-10.0),  # its own arrival lies before its departure
        _leg(5, 9, 1300, 60, 70, diverted=1.0),
        _leg(6, 20, 700, 70, 80, tail=" n1\t"),
        _leg(7, 20, 700, 70, 80, tail="N2"),
    ]
    found = {r.record_id: (r.last_airport_id, r.moved_unseen) for r in positions.aircraft_last_position(spark.createDataFrame(legs + legs[:2], COLUMNS)).collect()}
    assert found == {1: (None, None), 2: (20, False), 3: (30, True), 4: (50, False), 5: (60, False), 6: (60, True), 7: (None, None)}


def test_parking_counts_nights_and_frees_the_stand_at_departure(spark, slot):
    legs = [_leg(1, 1, 800, 10, 20), _leg(2, 3, 900, 20, 10), _leg(3, 2, 800, 30, 20, tail="N2"), _leg(4, 2, 1000, 20, 30, tail="N2")]
    legs += [_leg(5, 2, 900, 30, 20, tail="N3"), _leg(6, 4, 900, 20, 30, tail="N3")]
    found = positions.airport_parking_peaks(spark.createDataFrame(legs, COLUMNS)).collect()
    # The second aircraft leaves at the minute the third arrives.
    assert [(r.airport_id, r.stays, r.peak_aircraft) for r in found] == [(20, 3, 2)]
    assert found[0].peak_at.replace(tzinfo=None) == datetime.datetime(2026, 1, 2, 9, 0)
