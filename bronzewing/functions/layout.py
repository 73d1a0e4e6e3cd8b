"""Column layout of the monthly on-time extract and the bronze table.

Every extract field arrives as text. The typed layout below says which fields
are read as integers, which as decimal numbers and which stay text.
"""

from __future__ import annotations

# The 31 columns of the standard monthly extract, in file order.
EXTRACT_COLUMNS = (
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE",
    "OP_UNIQUE_CARRIER", "TAIL_NUM", "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN", "ORIGIN_CITY_NAME",
    "DEST_AIRPORT_ID", "DEST", "DEST_CITY_NAME",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY_NEW",
    "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY_NEW",
    "CANCELLED", "CANCELLATION_CODE", "DIVERTED",
    "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)

# Extract columns read as base-10 integers.
INT_COLUMNS = (
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME",
)

# Extract columns kept as text exactly as delivered.
STRING_COLUMNS = (
    "FL_DATE", "OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "ORIGIN_CITY_NAME",
    "DEST", "DEST_CITY_NAME", "CANCELLATION_CODE",
)

# Everything else is a decimal number: clock times, delays, indicators,
# elapsed times, distance and delay causes.
DOUBLE_COLUMNS = tuple(
    c for c in EXTRACT_COLUMNS if c not in INT_COLUMNS and c not in STRING_COLUMNS
)

NUMERIC_COLUMNS = tuple(c for c in EXTRACT_COLUMNS if c not in STRING_COLUMNS)

# The five delay-cause columns, in extract order.
CAUSE_COLUMNS = (
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)

# Input columns a monthly file must carry for a build.
REQUIRED_INPUT_COLUMNS = (
    "YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "ARR_DELAY_NEW",
    "CRS_DEP_TIME", "CRS_ARR_TIME",
)

# Columns the build derives, in the order they are appended.
DERIVED_COLUMNS = (
    "FlightDate", "source_file", "year_month", "sort_time", "is_delayed_15",
    "DayOfWeek", "IsWeekend", "IsPublicHoliday", "processing_timestamp",
)

BRONZE_COLUMNS = EXTRACT_COLUMNS + DERIVED_COLUMNS

# Default scope: the three New York metro airports.
DEFAULT_SCOPE = ("JFK", "LGA", "EWR")

# Default month range of a build, inclusive.
DEFAULT_FIRST_MONTH = "2023-01"
DEFAULT_LAST_MONTH = "2024-12"

# Monthly file names: T_ONTIME_REPORTING-MM_YY.csv
FILE_PREFIX = "T_ONTIME_REPORTING-"
FILE_SUFFIX = ".csv"


def spark_type(name: str) -> str:
    """Declared Spark SQL type of an extract or derived column."""
    if name in INT_COLUMNS:
        return "int"
    if name in DOUBLE_COLUMNS:
        return "double"
    return {
        "FlightDate": "date",
        "sort_time": "int",
        "is_delayed_15": "int",
        "DayOfWeek": "int",
        "IsWeekend": "int",
        "IsPublicHoliday": "int",
        "processing_timestamp": "timestamp",
    }.get(name, "string")


def ddl(columns) -> str:
    """A DDL schema string for the given column names."""
    return ", ".join(f"`{c}` {spark_type(c)}" for c in columns)
