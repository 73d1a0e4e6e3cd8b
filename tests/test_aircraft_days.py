"""What is known of aircraft before their departures, against a plain search of all their legs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from edge_rows import lines_frame

from bronzewing import jobs
from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.operators.aircraft_days import delay_root_chain, inbound_aircraft_state
from bronzewing.sources.extract import csv_scan

SCOPE = {"JFK", "LGA", "EWR"}
AIRPORTS = [(1, "JFK", -5), (2, "LAX", -8), (3, "LGA", -5), (4, "DEN", -7)]


def made_up_lines(spark):
    """One aircraft with many legs at the same few times, some others, and repeated, broken and late lines."""
    pick, rows = random.Random(4), []
    for k in range(900):
        origin, dest = pick.sample(AIRPORTS, 2)
        values = {
            "YEAR": "2023", "MONTH": "1", "DAY_OF_MONTH": pick.choice(["1", "2", "3", "31"]), "OP_UNIQUE_CARRIER": pick.choice("AB"),
            "TAIL_NUM": pick.choice(["JUNK", "JUNK", "N1", "N2", "N3", None]), "OP_CARRIER_FL_NUM": str(k % 700),
            "ORIGIN_AIRPORT_ID": pick.choice([str(origin[0])] * 9 + ["77"]), "ORIGIN": origin[1], "DEST": pick.choice([dest[1]] * 9 + [None]),
            "CRS_DEP_TIME": pick.choice(["0005", "0700", "0730", "0759", "1200", "2359", "2400", "2575", None]),
            "CRS_ARR_TIME": pick.choice(["0900", "1000", None]), "CRS_ELAPSED_TIME": pick.choice(["60.00", "95.00", None]),
            "DEP_DELAY_NEW": pick.choice(["0.00", "30.00", "120.00", None]), "ARR_DELAY_NEW": pick.choice(["0.00", "15.00", "40.00", "90.00", None]),
        }
        rows += [("f", 1, *[values.get(c) for c in EXTRACT_COLUMNS])] * pick.choice([1, 1, 2])
    return lines_frame(spark, rows)


def legs(lines) -> list[dict]:
    """The distinct typed lines, with their dates."""
    rows = [r.asDict() for r in csv_scan(lines, keep=()).distinct().collect()]
    for r in rows:
        try:
            r["FlightDate"] = dt.date(r["YEAR"], r["MONTH"], r["DAY_OF_MONTH"])
        except (TypeError, ValueError):
            r["FlightDate"] = None
    return rows


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def plain_states(rows, offsets):
    """Each scope departure with its aircraft's last sighting, by comparing it with all sightings."""
    seen, asked = {}, []
    for r in rows:
        clock, offset = r["CRS_DEP_TIME"], offsets.get(r["ORIGIN_AIRPORT_ID"])
        if None in (r["FlightDate"], clock, offset) or not (0 <= clock <= 2400 and clock % 100 < 60):
            continue
        due = r["FlightDate"].toordinal() * 1440 + clock // 100 * 60 + clock % 100 - offset * 60
        delay, late, length = r["DEP_DELAY_NEW"], r["ARR_DELAY_NEW"], r["CRS_ELAPSED_TIME"]
        own = seen.setdefault(r["TAIL_NUM"], [])
        if None not in (r["ORIGIN"], delay):
            own.append((-(due + delay), 0, -delay, r["ORIGIN"]))
        if None not in (r["DEST"], late, length):
            own.append((-(due + length + late), 1, -late, r["DEST"]))
        if r["ORIGIN"] in SCOPE:
            asked.append((r, due))
    for r, due in asked:
        last = min((s for s in seen[r["TAIL_NUM"]] if -s[0] < due), default=None) if r["TAIL_NUM"] else None
        state = (None,) * 4 if last is None else (("departed", "arrived")[last[1]], last[3], abs(last[2]), float(due + last[0]))
        yield (r["FlightDate"], r["TAIL_NUM"], r["OP_UNIQUE_CARRIER"], r["OP_CARRIER_FL_NUM"], r["ORIGIN"], r["DEST"], r["CRS_DEP_TIME"], *state)


def plain_chains(rows):
    """Each late scope leg with its root, by walking back leg by leg."""
    days = {}
    for r in rows:
        if None not in (r["TAIL_NUM"], r["FlightDate"], r["CRS_DEP_TIME"]):
            days.setdefault((r["TAIL_NUM"], r["FlightDate"]), []).append(r)
    keys = ("CRS_DEP_TIME", "CRS_ARR_TIME", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "ARR_DELAY_NEW")
    for day in days.values():
        day.sort(key=lambda r: [(r[k] is not None, r[k]) for k in keys])
        for i, r in enumerate(day):
            if (r["ARR_DELAY_NEW"] or 0) < 15 or not {r["ORIGIN"], r["DEST"]} & SCOPE:
                continue
            k = i
            while k and (day[k - 1]["ARR_DELAY_NEW"] or 0) >= 15 and day[k - 1]["DEST"] == day[k]["ORIGIN"] is not None:
                k -= 1
            root = [day[k][c] for c in ("OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "ARR_DELAY_NEW")]
            yield (r["FlightDate"], r["TAIL_NUM"], *[r[c] for c in keys[2:6]], r["CRS_DEP_TIME"], r["ARR_DELAY_NEW"], i - k, *root)


@pytest.mark.parametrize("source", ["made up", "small", "odd"])
def test_states_and_chains_match_a_plain_search(spark, source, request):
    if source == "made up":
        lines = made_up_lines(spark)
        airports = spark.createDataFrame(AIRPORTS, "airport_id long, airport_code string, utc_offset_hours int")
    else:
        folder = request.getfixturevalue(source)
        lines, airports = jobs.current(spark, folder), jobs.table(spark, folder, "airports")
    rows, offsets = legs(lines), {r.airport_id: r.utc_offset_hours for r in airports.collect()}
    if source == "small":  # the search takes long on all aircraft
        tails = sorted({r["TAIL_NUM"] for r in rows if r["TAIL_NUM"]})[:40]
        lines, rows = lines.where(lines.TAIL_NUM.isin(tails)), [r for r in rows if r["TAIL_NUM"] in tails]
    states = inbound_aircraft_state(lines, airports).collect()
    assert ordered(states) == ordered(plain_states(rows, offsets)) and any(r.last_event for r in states)
    chains = delay_root_chain(lines).collect()
    assert ordered(chains) == ordered(plain_chains(rows)) and any(r.steps_back for r in chains)


def test_later_events_change_no_state(spark):
    lines = made_up_lines(spark)
    airports = spark.createDataFrame(AIRPORTS, "airport_id long, airport_code string, utc_offset_hours int")
    first_two = inbound_aircraft_state(lines, airports).where("FlightDate <= '2023-01-02'").collect()
    without = inbound_aircraft_state(lines.where("DAY_OF_MONTH < 4"), airports).where("FlightDate <= '2023-01-02'").collect()
    assert ordered(first_two) == ordered(without)


def test_chains_are_traced_in_one_shuffle(spark):
    plan = delay_root_chain(made_up_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1


def test_only_scope_departures_are_shuffled_to_count_once(spark):
    airports = spark.createDataFrame(AIRPORTS, "airport_id long, airport_code string, utc_offset_hours int")
    state = inbound_aircraft_state(made_up_lines(spark), airports)
    plan = state._jdf.queryExecution().optimizedPlan().toString().splitlines()
    deduplicated = [k for k, row in enumerate(plan) if "Aggregate [" in row and "_id1#" in row]
    assert deduplicated and all(any("Filter" in row and "JFK" in row for row in plan[k + 1:k + 5]) for k in deduplicated)
