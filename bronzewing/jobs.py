"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds ``ontime_rows.parquet`` (extract lines), ``extract_files.parquet``
(the landing log) and ``airports.parquet``. Jobs that report on the bronze
table read it from storage: the first such job of a session builds it into a
fresh folder under the session's ``spark.checkpoint.dir`` and later jobs of
the same session and data folder reuse it, as a team reads its persisted
bronze table instead of rebuilding it for every report.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.functions import calendar as cal
from bronzewing.functions import flight as fl
from bronzewing.functions.flight import base_name
from bronzewing.functions.layout import DEFAULT_SCOPE, EXTRACT_COLUMNS
from bronzewing.functions.parsing import typed
from bronzewing.operators import aircraft_days as ad
from bronzewing.operators import change_points as cp
from bronzewing.operators import code_repair as cr
from bronzewing.operators import delay_analytics as da
from bronzewing.operators import estimates as es
from bronzewing.operators import flight_history as fh
from bronzewing.operators import forecast as fo
from bronzewing.operators import legs as lg
from bronzewing.operators import profiling as pf
from bronzewing.operators import revisions as rv
from bronzewing.operators import risk_model as rm
from bronzewing.operators.features import derive_features as derive
from bronzewing.operators.features import scope_filter as keep_scope
from bronzewing.operators.joins import keep_matching
from bronzewing.plans import bronze as bz
from bronzewing.plans import maintenance as mt
from bronzewing.sources import extract as ex
from bronzewing.sources import landings as ld
from bronzewing.sources.csv_files import read_extract_folder
from bronzewing.streaming import disruptions as ds
from bronzewing.streaming import ingest as st

LINES = "ontime_rows"
LANDINGS = "extract_files"
AIRPORTS = "airports"

log = logging.getLogger(__name__)
_lock = threading.Lock()
_built: dict[tuple, str] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's spark.checkpoint.dir.

    When it is unset on a local session (tests, a laptop) a fresh folder is
    made and set as the checkpoint folder; on a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="bronzewing-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the work root for one run's output."""
    return f"{work_root(spark)}/bronzewing/{kind}-{uuid.uuid4().hex}"


def as_of(spark: SparkSession, data_dir: str, until=None):
    """The newest landing time of the log (up to ``until``), as a timestamp column.

    Jobs stamp the rows they build with it, so a rerun over the same landings
    writes an identical table. It is carried as epoch microseconds, free of
    any session time zone.
    """
    landings = table(spark, data_dir, LANDINGS)
    if until is not None:
        landings = landings.where(F.col("delivered_at") <= F.lit(until).cast("timestamp"))
    micros = landings.agg(F.unix_micros(F.max("delivered_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """What a built table depends on: the session, the folder and the landings so far."""
    landed = table(spark, data_dir, LANDINGS).agg(
        F.count(F.lit(1)), F.max("delivered_at"), F.bit_xor(F.xxhash64("delivery_id", "file_path", "delivered_at"))
    )
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), *landed.first()


def build(spark: SparkSession, data_dir: str, run_ts=None) -> tuple[str, DataFrame]:
    """Build the bronze table of a data folder into a fresh folder; return path and table."""
    path = fresh_folder(spark, "bronze")
    out = bz.bronze_build(
        table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS), path,
        run_ts=as_of(spark, data_dir) if run_ts is None else run_ts,
    )
    key = _key(spark, data_dir)
    with _lock:
        _built[key] = path
    return path, out


def bronze_path(spark: SparkSession, data_dir: str) -> str:
    """Path of this session's bronze table for the data folder, built on first use."""
    key = _key(spark, data_dir)
    with _lock:
        path = _built.get(key)
    if path is None:
        path, _ = build(spark, data_dir)
    return path


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze table of the data folder."""
    return bz.read_bronze(spark, bronze_path(spark, data_dir))


# --- build, audit and read-back ------------------------------------------


def bronze_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table for 2023-01..2024-12 and return it as read back."""
    return build(spark, data_dir)[1]


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows (check, observed, status) of the stored bronze table."""
    return bz.bronze_audit(bronze(spark, data_dir))


def build_then_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table, then audit what was written; errors end the job."""
    _, out = build(spark, data_dir)
    return bz.bronze_audit(out)


def bronze_month_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of 2024-01..2024-03, reading only those month folders."""
    return bz.bronze_month_slice(spark, bronze_path(spark, data_dir))


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bronze rows in flight-date, then scheduled-time order."""
    return bz.chronological_sort(bronze(spark, data_dir))


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze row count and whether it lies in 900,000..1,200,000."""
    return bz.row_count_check(bronze(spark, data_dir))


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest FlightDate of the bronze table, judged against 2023-01 and 2024-12."""
    return bz.date_range_check(bronze(spark, data_dir))


def month_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bronze months and the expected months of 2023-01..2024-12 that have no rows."""
    return bz.month_coverage_check(bronze(spark, data_dir))


def month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per year_month, in month order."""
    return bz.month_histogram(bronze(spark, data_dir))


def scope_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows from, to and touching JFK, LGA or EWR; complete when every row touches them."""
    return bz.scope_coverage_check(bronze(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent per delay label (0 and 1 always listed)."""
    return bz.label_distribution(bronze(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled bronze rows and their percentage."""
    return bz.cancellation_rate(bronze(spark, data_dir))


def holiday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows on public holidays and the number of holiday dates among them."""
    return bz.holiday_volume(bronze(spark, data_dir))


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest origin airports in the bronze table."""
    return bz.top_origins(bronze(spark, data_dir))


def holiday_dates_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest holiday dates in the bronze table, with their flights."""
    return bz.holiday_dates_present(bronze(spark, data_dir))


# --- landing log and extract lines ----------------------------------------


def latest_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed path: current landing, number of landings and lines of the current copy."""
    return ld.latest_file_state(table(spark, data_dir, LANDINGS), table(spark, data_dir, LINES))


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: expected monthly files present or missing, and unexpected files."""
    return ld.delivery_check(table(spark, data_dir, LANDINGS))


def out_of_range_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files a build ignores: names outside the month range or not expected."""
    return ld.out_of_range_files(table(spark, data_dir, LANDINGS), table(spark, data_dir, LINES))


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current file and required column: present in the header or not (no rows read)."""
    return ld.schema_contract(table(spark, data_dir, LANDINGS))


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings whose header differs from the standard layout: missing, extra, reordered."""
    return ld.file_header_drift(table(spark, data_dir, LANDINGS))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line typed by column name."""
    return ex.csv_scan(table(spark, data_dir, LINES))


def monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the current in-range files with their source file; fails when none landed."""
    return ex.monthly_ingest(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def file_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current in-range file: lines read, lines touching the scope, percent kept."""
    return bz.file_retention(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines whose ORIGIN or DEST is exactly JFK, LGA or EWR."""
    return keep_scope(ex.csv_scan(table(spark, data_dir, LINES)), DEFAULT_SCOPE)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with the derived calendar, direction, label, holiday and run-time columns."""
    return derive(ex.csv_scan(table(spark, data_dir, LINES)), run_ts=as_of(spark, data_dir))


# --- delay analytics over the bronze table --------------------------------


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(bronze(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


monthly_scope_delay_rate = _report(da.monthly_scope_delay_rate)
airport_direction_month_delay = _report(da.airport_direction_month_delay)
carrier_delay_scorecard = _report(da.carrier_delay_scorecard)
weekday_delay_profile = _report(da.weekday_delay_profile)
holiday_weekend_delay = _report(da.holiday_weekend_delay)
departure_hour_delay = _report(da.departure_hour_delay)
delay_cause_breakdown = _report(da.delay_cause_breakdown)
route_volume_top = _report(da.route_volume_top)
daily_airport_volume = _report(da.daily_airport_volume)
cancellation_code_mix = _report(da.cancellation_code_mix)
rolling_7day_delay_rate = _report(da.rolling_7day_delay_rate)
month_over_month_change = _report(da.month_over_month_change)
carrier_month_rank = _report(da.carrier_month_rank)
first_last_departures = _report(da.first_last_departures)
intra_scope_flights = _report(da.intra_scope_flights)
carrier_airport_share = _report(da.carrier_airport_share)
on_time_rollup = _report(da.on_time_rollup)
diverted_flights_report = _report(da.diverted_flights_report)
block_time_overrun = _report(da.block_time_overrun)
delay_distribution_buckets = _report(da.delay_distribution_buckets)
tail_utilization = _report(da.tail_utilization)
overnight_arrivals = _report(da.overnight_arrivals)
distance_band_delay = _report(da.distance_band_delay)
weekly_delay_trend = _report(da.weekly_delay_trend)


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze flights and delay share per city market and state at the non-scope end."""
    return da.market_rollup(bronze(spark, data_dir), table(spark, data_dir, AIRPORTS))



# --- data-quality profiles of the current in-range lines ------------------


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the current copies of in-range files, before the scope filter."""
    return ex.current_lines(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring more than once among the current in-range files."""
    return pf.duplicate_line_report(current(spark, data_dir))


def late_reported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose flight month differs from the month their file is named for."""
    return pf.late_reported_rows(current(spark, data_dir))


def code_case_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes an exact match misses only through case or surrounding spaces."""
    return pf.code_case_anomalies(current(spark, data_dir))


def bad_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose year, month and day form no calendar date, with the publisher date."""
    return pf.bad_date_rows(current(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current in-range file and column: NULL or empty fields and unparsable values."""
    return pf.null_profile(current(spark, data_dir))


def indicator_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the outcome-field rules (cancellations, diversions, delay causes)."""
    return pf.indicator_consistency_check(current(spark, data_dir))


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable numeric texts over every line of every landing."""
    return pf.unparsable_values(table(spark, data_dir, LINES))


def calendar_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose weekday or date text disagrees with the date from the parts."""
    return pf.calendar_field_mismatch(current(spark, data_dir))


def airport_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes and numbers that disagree with the airport list."""
    return pf.airport_reference_check(current(spark, data_dir), table(spark, data_dir, AIRPORTS))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current in-range file: lines, header columns, missing required columns, share in scope.

    A preview of three lines is written as JSON to a fresh folder, which the log names.
    """
    path = fresh_folder(spark, "input-preview")
    input_preview(spark, data_dir).write.option("ignoreNullFields", "false").json(path)
    log.info("preview of the input lines: %s", path)
    return mt.input_profile(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three lines that a build would read: date parts, airports and arrival delay."""
    return mt.input_preview(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing of a re-delivered path: order, lines, lines added and removed."""
    return rv.delivery_revisions(table(spark, data_dir, LANDINGS), table(spark, data_dir, LINES))


def invalid_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines with reasons, written to their own folder next to the loadable lines."""
    return mt.invalid_row_quarantine(
        table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS), fresh_folder(spark, "validated"),
    )


# --- aircraft rotations ---------------------------------------------------


def tail_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled ground minutes between consecutive legs of an aircraft at a scope airport."""
    return lg.tail_turnaround_times(current(spark, data_dir))


def delay_propagation_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope airport: how often a late arrival leaves the next leg late."""
    return lg.delay_propagation_legs(current(spark, data_dir))


def inbound_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the aircraft of each scope departure was last seen before the scheduled time, and how late it ran."""
    return ad.inbound_aircraft_state(current(spark, data_dir), table(spark, data_dir, AIRPORTS))


def delay_root_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight of the aircraft's day on which the delay of each late scope flight began."""
    return ad.delay_root_chain(current(spark, data_dir))


def code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scope flights that have a wrong airport code, repaired, as bronze rows."""
    return cr.code_repair(current(spark, data_dir), table(spark, data_dir, AIRPORTS), run_ts=as_of(spark, data_dir))


def delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady delay level per scope airport, and the change from one to the next."""
    return cp.delay_change_points(bronze(spark, data_dir))


# --- table maintenance ----------------------------------------------------

REFRESH_SINCE = "2024-10-01T00:00:00Z"


def bronze_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from landings up to 2024-10-01, then refresh the months later landings touch."""
    lines, landings = table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS)
    path = fresh_folder(spark, "bronze")
    earlier = landings.where(F.col("delivered_at") <= F.lit(REFRESH_SINCE).cast("timestamp"))
    bz.write_bronze(bz.bronze_rows(lines, earlier, run_ts=as_of(spark, data_dir, REFRESH_SINCE)), path)
    return mt.bronze_month_refresh(lines, landings, path, REFRESH_SINCE, run_ts=as_of(spark, data_dir))


def write_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then compare the computed rows with the stored table per month."""
    lines, landings = table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS)
    ts = as_of(spark, data_dir)
    path, _ = build(spark, data_dir, run_ts=ts)
    return mt.write_roundtrip_check(bz.bronze_rows(lines, landings, run_ts=ts), spark, path)


def revised_flight_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per flight from landings up to 2024-10-01, then merge the later landings into it."""
    lines, landings = table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS)
    path = fresh_folder(spark, "flights")
    mt.upsert_flights(lines, landings.where(F.col("delivered_at") <= F.lit(REFRESH_SINCE).cast("timestamp")), path)
    return mt.upsert_flights(lines, landings, path, REFRESH_SINCE)


def flight_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported outcome of each scope flight, with the time it held."""
    return fh.flight_outcome_history(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


def flight_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flown scope flight with its delay label and what was known before its day."""
    return fh.flight_delay_features(bronze(spark, data_dir))


def csv_folder_to_bronze(spark: SparkSession, folder: str, path: str, audit_path: str, run_ts=None) -> DataFrame:
    """Build the bronze table at ``path`` from a folder of monthly CSV files, and write its audit's rows.

    Returns the table as read back. The audit's verdicts never stop the job; errors do.
    """
    lines, landings = read_extract_folder(spark, folder)
    out = bz.bronze_build(lines, landings, path, run_ts=run_ts)
    bz.bronze_audit(out).write.mode("overwrite").parquet(audit_path)
    return out


# --- estimates and model --------------------------------------------------

approx_delay_percentiles = _report(es.approx_delay_percentiles)
approx_distinct_tails = _report(es.approx_distinct_tails)
approx_top_routes = _report(es.approx_top_routes)
delay_risk_model = _report(rm.delay_risk_model)


def monthly_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the flights of 2024-07..2025-01, each month from a run at its start."""
    return fo.monthly_delay_forecast(table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS))


# --- streaming ------------------------------------------------------------


BATCH_BYTES = 512 * 1024 * 1024


def line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract lines table read as a stream.

    A batch is bounded by its files' size and not by their number, as each batch has a
    fixed cost that many small files would multiply.
    """
    schema = table(spark, data_dir, LINES).schema
    # as a pattern, the path may name one file or a folder of part files
    path = f"{data_dir.rstrip('/')}/{LINES}.parque[t]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines into a bronze table until all have landed; return the table."""
    out = fresh_folder(spark, "stream")
    q = st.bronze_stream_ingest(
        line_stream(spark, data_dir), lambda: table(spark, data_dir, LANDINGS),
        f"{out}/store", f"{out}/bronze", f"{out}/checkpoint",
    )
    q.awaitTermination()
    st.settle_bronze(table(spark, data_dir, LANDINGS), f"{out}/store", f"{out}/bronze")
    return bz.read_bronze(spark, f"{out}/bronze")


def stream_monthly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scope delay share kept current by a stream of landings."""
    out = fresh_folder(spark, "stream")
    q = st.stream_monthly_delay_rate(
        line_stream(spark, data_dir), lambda: table(spark, data_dir, LANDINGS),
        f"{out}/state", f"{out}/result", f"{out}/checkpoint",
    )
    q.awaitTermination()
    st.settle_monthly_rate(table(spark, data_dir, LANDINGS), f"{out}/state", f"{out}/result")
    return st.latest_result(spark, f"{out}/result")


def stream_file_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing that brought lines: lines read and in scope, from a stream."""
    out = fresh_folder(spark, "stream")
    q = st.stream_file_retention(
        line_stream(spark, data_dir), lambda: table(spark, data_dir, LANDINGS), f"{out}/report", f"{out}/checkpoint",
    )
    q.awaitTermination()
    return st.retention_report(spark, f"{out}/report")


def stream_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of cancellations at the scope airports, from a stream of landings."""
    out = fresh_folder(spark, "stream")
    ds.follow_outcomes(line_stream(spark, data_dir), f"{out}/outcomes", f"{out}/checkpoint").awaitTermination()
    return ds.disruption_episodes(
        spark, f"{out}/outcomes", table(spark, data_dir, LANDINGS), table(spark, data_dir, AIRPORTS)
    )


# --- holidays -------------------------------------------------------------


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """US federal holidays of every year that occurs in the extract lines."""
    years = (
        table(spark, data_dir, LINES).select(typed("YEAR").alias("y")).where(F.col("y").between(1, 9999))
        .distinct()
        .select(F.make_date("y", F.lit(1), F.lit(1)).alias("first_day"),
                F.make_date("y", F.lit(12), F.lit(31)).alias("last_day"))
    )
    return cal.holiday_calendar_between(years)


def holiday_package_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the holiday flag equals the dates of the common holiday package, date by date."""
    return cal.holiday_package_parity(bronze(spark, data_dir))


# --- single operators over the typed lines --------------------------------


def _typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.csv_scan(table(spark, data_dir, LINES))


def month_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files of 2023-01..2024-12 with how many landings each name received."""
    landed = (
        table(spark, data_dir, LANDINGS)
        .groupBy(base_name(F.col("file_path")).alias("expected_file"))
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    return ld.month_manifest(spark).join(landed, "expected_file", "left").select(
        "year_month", "year", "month", "expected_file",
        F.coalesce("landings", F.lit(0)).alias("landings"),
    )


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of standard-layout and drifted-layout files combined by column name."""
    lines, landings = table(spark, data_dir, LINES), table(spark, data_dir, LANDINGS)
    files = ld.in_range_files(landings, ld.month_manifest(spark)).select("delivery_id")
    return ex.csv_scan(keep_matching(lines, files, "delivery_id"), keep=("file_path",))


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table and list what storage holds: files and rows per month folder."""
    path, _ = build(spark, data_dir)
    return (
        spark.read.parquet(path)
        .groupBy("year_month")
        .agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"), F.count(F.lit(1)).alias("rows"))
    )


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze table read back with its partition column."""
    return bronze(spark, data_dir)


def _with(name: str, expr_fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        lines = _typed_lines(spark, data_dir)
        return lines.select("file_path", "delivery_id", *EXTRACT_COLUMNS, expr_fn().alias(name))

    return job


def _flight_date():
    return cal.date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH"))


date_from_parts = _with("FlightDate", _flight_date)
year_month_key = _with("year_month", lambda: cal.year_month_key(F.col("YEAR"), F.col("MONTH")))
directional_time = _with(
    "sort_time",
    lambda: fl.directional_time(F.col("ORIGIN"), F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME"), DEFAULT_SCOPE),
)
delay_label = _with("is_delayed_15", lambda: fl.delay_label(F.col("ARR_DELAY_NEW")))
day_of_week = _with("DayOfWeek", lambda: cal.day_of_week(_flight_date()))
weekend_flag = _with("IsWeekend", lambda: cal.weekend_flag(_flight_date()))
holiday_flag = _with("IsPublicHoliday", lambda: cal.holiday_flag(_flight_date()))
source_lineage = _with("source_file", lambda: base_name(F.col("file_path")))


def processing_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines stamped with the run timestamp (the newest landing time of the log)."""
    return _typed_lines(spark, data_dir).withColumn("processing_timestamp", as_of(spark, data_dir))


def holiday_window_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay share on days around the 2022-2025 US federal holidays."""
    return da.holiday_window_delay(bronze(spark, data_dir), cal.holiday_calendar(spark, 2022, 2025))
