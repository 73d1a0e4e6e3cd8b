"""Aircraft rotations against a brute-force pairing of the same legs in pandas."""

from __future__ import annotations

from pyspark.sql import functions as F

from bronzewing import jobs
from bronzewing.functions.calendar import date_from_parts
from bronzewing.operators.legs import delay_propagation_legs, tail_turnaround_times
from bronzewing.sources.extract import csv_scan

SCOPE = {"JFK", "LGA", "EWR"}


def _minutes(hhmm):
    return (hhmm // 100) * 60 + hhmm % 100


def _legs(cur):
    return csv_scan(cur, keep=()).dropDuplicates().select(
        "TAIL_NUM", date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("FlightDate"),
        "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME",
    ).toPandas()


def _brute_force(pdf):
    """Pairs of consecutive legs per aircraft and day, and the (tail, day) groups with tied schedules."""
    legs = pdf.dropna(subset=["TAIL_NUM", "FlightDate", "CRS_DEP_TIME"])
    pairs, tied = [], set()
    for key, g in legs.groupby(["TAIL_NUM", "FlightDate"]):
        if g.duplicated(subset=["CRS_DEP_TIME", "CRS_ARR_TIME"]).any():
            tied.add((key[0], str(key[1])))
        g = g.sort_values(["CRS_DEP_TIME", "CRS_ARR_TIME"], na_position="first", kind="stable")
        rows = g.to_dict("records")
        for prev, nxt in zip(rows, rows[1:]):
            if prev["DEST"] in SCOPE and nxt["ORIGIN"] == prev["DEST"]:
                ground = _minutes(int(nxt["CRS_DEP_TIME"]))
                arr = prev["CRS_ARR_TIME"]
                ground = None if arr != arr or arr is None else ground - _minutes(int(arr))
                pairs.append((prev["TAIL_NUM"], str(prev["FlightDate"]), prev["DEST"],
                              int(prev["OP_CARRIER_FL_NUM"]), int(nxt["OP_CARRIER_FL_NUM"]), ground))
    return pairs, tied


def test_turnaround_pairs_match_brute_force(spark, small):
    cur = jobs.current(spark, small)
    want, tied = _brute_force(_legs(cur))
    got = [(r.TAIL_NUM, str(r.FlightDate), r.airport, r.prev_fl_num, r.next_fl_num, r.ground_minutes)
           for r in tail_turnaround_times(cur).collect()]

    def untied(rows):
        return sorted(r for r in rows if (r[0], r[1]) not in tied)

    assert want and untied(got) == untied(want)
    assert len(got) == len(want)


def test_propagation_counts_are_consistent(spark, small):
    rows = delay_propagation_legs(jobs.current(spark, small)).collect()
    assert rows
    for r in rows:
        assert r.late_in_late_out <= r.late_in <= r.pairs
        assert r.on_in_late_out <= r.pairs - r.late_in


def test_with_next_splits_a_hot_group_and_stays_exact(spark):
    from pyspark.sql import functions as F

    from bronzewing.operators.legs import with_next

    # Made-up rows: one group holds most rows, a few small groups around it, tied times included.
    rows = [("HOT", 1, i % 97, i) for i in range(2000)] + [(f"G{g}", 1, t, 10_000 + g * 10 + t)
                                                          for g in range(5) for t in range(3)]
    df = spark.createDataFrame(rows, "tail string, day int, t int, id int")
    got = with_next(df, ["tail", "day"], F.expr("t div 10"), [F.col("t").asc()], ["id", "t"]).collect()
    assert len(got) == len(rows)
    by_group = {}
    for r in got:
        by_group.setdefault(r.tail, []).append(r)
    for tail, members in by_group.items():
        lasts = [r for r in members if r.next_id is None]
        assert len(lasts) == 1, tail
        successors = [r.next_id for r in members if r.next_id is not None]
        assert len(set(successors)) == len(members) - 1
        assert all(r.next_t >= r.t for r in members if r.next_id is not None)
        firsts = {r.id for r in members} - set(successors)
        assert len(firsts) == 1


def test_legs_are_shuffled_once_and_no_task_keeps_all_of_its_lines(spark, small):
    for report in (tail_turnaround_times, delay_propagation_legs):
        plan = report(jobs.table(spark, small, "ontime_rows"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(TAIL_NUM") == 1
        assert "_h1" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_legs_are_sorted_once(spark, small):
    plan = delay_propagation_legs(jobs.current(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [TAIL_NUM") == 1
