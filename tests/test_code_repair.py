"""Airport codes repaired by letters, number and city, on lines made up for the test and on stored ones."""

from __future__ import annotations

import re

from edge_rows import lines_frame

from bronzewing import jobs
from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.operators.code_repair import code_repair
from bronzewing.sources.extract import csv_scan

AIRPORTS = [(1, "JFK", "New York, NY"), (2, "LGA", "New York, NY"), (3, "EWR", "Newark, NJ"), (4, "LAX", "Los Angeles, CA"), (5, "SFO", "San Francisco, CA")]

# origin code, number and city; the code expected after repair
CASES = [
    ("jfk", None, None, "JFK"),
    (" Lga ", "4", "Newark, NJ", "LGA"),
    ("???", " 1 ", "Newark, NJ", "JFK"),
    (None, "3", None, "EWR"),
    (None, "99", "newark,  NJ ", "EWR"),
    ("XXX", "x", "Newrk, NJ", "EWR"),
    ("XXX", None, "Newaark, NJ", "EWR"),
    ("XXX", None, "Newbrk, NJ", "EWR"),
    ("XXX", None, "Newrak, NJ", None),
    ("XXX", None, "New York, NY", None),
    ("JFK", "4", "Los Angeles, CA", None),
    (None, None, None, None),
    ("", None, "", None),
]


def lines(spark):
    rows = []
    for k, (code, number, city, _) in enumerate(CASES):
        values = {"YEAR": "2023", "MONTH": "1", "DAY_OF_MONTH": "2", "OP_CARRIER_FL_NUM": str(k), "ORIGIN": code, "ORIGIN_AIRPORT_ID": number,
                  "ORIGIN_CITY_NAME": city, "DEST": "SFO", "CRS_DEP_TIME": "0900", "CRS_ARR_TIME": "1000"}
        rows += [("s/f.csv", 1, *[values.get(c) for c in EXTRACT_COLUMNS])] * 2
    return lines_frame(spark, rows)


def test_each_way_of_repair(spark):
    airports = spark.createDataFrame(AIRPORTS, "airport_id long, airport_code string, city_name string")
    rows = code_repair(lines(spark), airports).collect()
    want = [(k, code, new) for k, (code, _, _, new) in enumerate(CASES) if new] * 2
    assert sorted(((r.OP_CARRIER_FL_NUM, r.raw_origin, r.ORIGIN) for r in rows), key=repr) == sorted(want, key=repr)
    assert all((r.in_bronze, r.sort_time, r.source_file, r.year_month) == (False, 900, "f.csv", "2023-01") for r in rows)


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    return a == b or any(short[:i] + short[i + (len(a) == len(b)) :] == long[:i] + long[i + 1 :] for i in range(len(long)))


def test_stored_lines_match_a_plain_repair(spark, odd):
    airports = jobs.table(spark, odd, "airports").collect()
    codes, numbers = {a.airport_code for a in airports}, {a.airport_id: a.airport_code for a in airports}

    def plain(text):
        return re.sub(r"\s+", " ", text).strip().lower()

    def repaired(code, number, city):
        if code in codes:
            return code
        if code and code.strip().upper() in codes:
            return code.strip().upper()
        if number in numbers:
            return numbers[number]
        near = {a.airport_code for a in airports if city and one_edit(plain(a.city_name), plain(city))}
        return near.pop() if len(near) == 1 else code

    want = []
    for r in csv_scan(jobs.current(spark, odd)).collect():
        ends = [repaired(r[end], r[f"{end}_AIRPORT_ID"], r[f"{end}_CITY_NAME"]) for end in ("ORIGIN", "DEST")]
        if ends != [r.ORIGIN, r.DEST] and {"JFK", "LGA", "EWR"} & set(ends):
            want.append((*ends, r.ORIGIN, r.DEST, r.OP_CARRIER_FL_NUM, bool({"JFK", "LGA", "EWR"} & {r.ORIGIN, r.DEST})))
    got = [(r.ORIGIN, r.DEST, r.raw_origin, r.raw_dest, r.OP_CARRIER_FL_NUM, r.in_bronze) for r in jobs.code_repair(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got
