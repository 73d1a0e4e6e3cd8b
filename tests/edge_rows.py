"""Hand-written extract lines covering the edge cases of the build.

OP_CARRIER_FL_NUM numbers the rows; an empty field is NULL. The flights are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from bronzewing.functions.layout import EXTRACT_COLUMNS

HEADER = ("YEAR", "MONTH", "DAY_OF_MONTH", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME",
          "CRS_ARR_TIME", "ARR_DELAY_NEW", "CANCELLED", "DIVERTED")

LINES = """
2023,1,1,1,JFK,LAX,0900,1215,0.00,0.00,0.00
2023,1,2,2,ORD,LGA,0700,1005,15.00,0.00,0.00
2023,1,3,3,EWR,JFK,2400,0045,14.00,0.00,0.00
2023,1,3,4,LAX,JFK,2230,0655,120.00,0.00,0.00
2023,1,7,5,LGA,ATL,0005,0230,,1.00,0.00
2023,1,7,6,BUF,ORD,0600,0700,30.00,0.00,0.00
2023,1,9,7,,EWR,0800,0930,,0.00,1.00
2023,1,9,8,,BOS,0800,0930,0.00,0.00,0.00
2023,1,9,9,jfk,BOS,0800,0930,0.00,0.00,0.00
2023,2,29,10,JFK,MIA,1100,1410,16.00,0.00,0.00
2023,,5,11,JFK,SFO,1300,1630,0.00,0.00,0.00
2023,11,10,12,LGA,DFW,1500,1800,3.00,0.00,0.00
2024,2,29,13,EWR,DEN,1700,1930,45.00,0.00,0.00
2024,12,31,14,DEN,EWR,1800,2345,0.00,0.00,0.00
""".strip().splitlines()

# Row number -> (FlightDate, year_month, sort_time, is_delayed_15, DayOfWeek, IsWeekend, IsPublicHoliday)
EXPECTED = {
    1: (dt.date(2023, 1, 1), "2023-01", 900, 0, 1, 1, 1),
    2: (dt.date(2023, 1, 2), "2023-01", 1005, 1, 2, 0, 1),
    3: (dt.date(2023, 1, 3), "2023-01", 2400, 0, 3, 0, 0),
    4: (dt.date(2023, 1, 3), "2023-01", 655, 1, 3, 0, 0),
    5: (dt.date(2023, 1, 7), "2023-01", 5, 0, 7, 1, 0),
    7: (dt.date(2023, 1, 9), "2023-01", 930, 0, 2, 0, 0),
    10: (None, "2023-02", 1100, 1, None, 0, 0),
    11: (None, "2023", 1300, 0, None, 0, 0),
    12: (dt.date(2023, 11, 10), "2023-11", 1500, 0, 6, 0, 1),
    13: (dt.date(2024, 2, 29), "2024-02", 1700, 1, 5, 0, 0),
    14: (dt.date(2024, 12, 31), "2024-12", 2345, 0, 3, 0, 0),
}

CHRONOLOGICAL = [10, 11, 1, 2, 4, 3, 5, 7, 12, 13, 14]


def text_rows(file_path: str = "ontime/shard=000/T_ONTIME_REPORTING-01_23.csv", delivery_id: int = 1):
    """The lines as extract rows: file_path, delivery_id and all 31 text fields."""
    out = []
    for line in LINES:
        values = dict(zip(HEADER, [v if v != "" else None for v in line.split(",")]))
        out.append((file_path, delivery_id, *[values.get(c) for c in EXTRACT_COLUMNS]))
    return out


def lines_frame(spark, rows):
    schema = "file_path string, delivery_id bigint, " + ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def landings_frame(spark, landings):
    """landings: (delivery_id, file_path, delivered_at, header_line)."""
    rows = [(d, p, t, 1000, h) for d, p, t, h in landings]
    return spark.createDataFrame(
        rows, "delivery_id bigint, file_path string, delivered_at timestamp, byte_size bigint, header_line string"
    )


STANDARD_HEADER = ",".join(EXTRACT_COLUMNS)
