"""Outcome versions of flights and features from earlier days, on flights made up for these tests."""

from __future__ import annotations

import datetime as dt

from edge_rows import STANDARD_HEADER, landings_frame, lines_frame

from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.operators.flight_history import flight_delay_features, flight_outcome_history
from bronzewing.plans.bronze import bronze_rows
from bronzewing.plans.maintenance import upsert_flights

PATH = "ontime/shard=000/T_ONTIME_REPORTING-01_23.csv"


def _line(delivery, day, number, delay, dest="LAX"):
    values = {"YEAR": "2023", "MONTH": "1", "DAY_OF_MONTH": str(day), "OP_UNIQUE_CARRIER": "B6", "ORIGIN": "JFK", "DEST": dest,
              "OP_CARRIER_FL_NUM": str(number), "CRS_DEP_TIME": "0900", "ARR_DELAY_NEW": delay}
    return (PATH, delivery, *[values.get(c) for c in EXTRACT_COLUMNS])


def test_versions_start_where_the_outcome_changes(spark, scratch):
    times = [dt.datetime(2023, 2, d) for d in range(1, 6)]
    landings = landings_frame(spark, [(k + 1, PATH, t, STANDARD_HEADER) for k, t in enumerate(times)])
    # landing 2 repeats the outcome, 3 lacks the flight, 4 changes it, 5 brings the first one back
    lines = lines_frame(spark, [_line(1, 1, 7, "3"), _line(1, 1, 7, None), _line(2, 1, 7, "3"), _line(4, 1, 7, "20"), _line(5, 1, 7, "3")])
    rows = sorted(flight_outcome_history(lines, landings).collect(), key=lambda r: r.version)
    assert [(r.version, r.delivery_id, r.ARR_DELAY_NEW, r.is_delayed_15) for r in rows] == [(1, 1, 3, 0), (2, 4, 20, 1), (3, 5, 3, 0)]
    assert [r.valid_to for r in rows] == [times[3], times[4], None]
    path = f"{scratch}/flights"
    upsert_flights(lines, landings.where("delivery_id < 5"), path)
    for _ in range(2):
        stored = upsert_flights(lines, landings, path, "2023-02-04T00:00:00").collect()
        assert [(r.delivery_id, r.ARR_DELAY_NEW) for r in stored] == [(5, 3)]


def test_features_know_earlier_days_only(spark):
    landings = landings_frame(spark, [(1, PATH, dt.datetime(2023, 2, 1), STANDARD_HEADER)])
    lines = lines_frame(spark, [_line(1, 1, 1, "30"), _line(1, 2, 2, "0"), _line(1, 2, 3, "40", "BOS"), _line(1, 30, 4, "0")])
    rows = {r.OP_CARRIER_FL_NUM: r for r in flight_delay_features(bronze_rows(lines, landings)).collect()}
    assert [(rows[k].carrier_flights, rows[k].carrier_delay_rate) for k in (1, 2, 3, 4)] == [(0, None), (1, 1.0), (1, 1.0), (2, 0.5)]
    assert [(rows[k].route_flights, rows[k].hour_load) for k in (1, 2, 3, 4)] == [(0, 1), (1, 2), (0, 2), (1, 1)]
