"""Streaming ingestion: final state equals the batch jobs, also after a stop and restart."""

from __future__ import annotations

import datetime as dt
import shutil
import time

from pyspark.sql import functions as F

from bronzewing import jobs
from bronzewing.functions.layout import BRONZE_COLUMNS
from bronzewing.operators.delay_analytics import monthly_scope_delay_rate
from bronzewing.plans import bronze as bz
from bronzewing.plans.maintenance import revised_flight_upsert
from bronzewing.streaming import disruptions as ds
from bronzewing.streaming import ingest as st


def _stage_landings(spark, folder, out):
    """Lay the lines out as a landing zone: one folder per landing, written in landing order."""
    lines = spark.read.parquet(f"{folder}/ontime_rows.parquet")
    landings = spark.read.parquet(f"{folder}/extract_files.parquet")
    order = [r.delivery_id for r in landings.orderBy("delivered_at", "delivery_id").collect()]
    for i, d in enumerate(order):
        part = lines.where(F.col("delivery_id") == d)
        part.coalesce(1).write.parquet(f"{out}/landing={i:05d}")
    return lines.schema, landings


def _stream(spark, schema, zone):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 4).option("recursiveFileLookup", "true") \
        .parquet(zone)


def test_stream_ingest_survives_restart_and_equals_build(spark, small, scratch):
    zone = f"{scratch}/zone"
    schema, landings = _stage_landings(spark, small, zone)
    out = f"{scratch}/out"
    q = st.bronze_stream_ingest(_stream(spark, schema, zone), landings, f"{out}/store", f"{out}/bronze",
                                f"{out}/cp", available_now=False)
    deadline = time.time() + 300
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    stopped_after = spark.read.parquet(f"{out}/store/seen").select("batch_id").distinct().count()
    assert stopped_after >= 1
    q = st.bronze_stream_ingest(_stream(spark, schema, zone), landings, f"{out}/store", f"{out}/bronze", f"{out}/cp")
    q.awaitTermination()
    got = bz.read_bronze(spark, f"{out}/bronze")
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    want = bz.bronze_rows(lines, landings)
    cols = [c for c in BRONZE_COLUMNS if c != "processing_timestamp"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_stream_monthly_rate_retracts_replaced_copies(spark, small, scratch):
    zone = f"{scratch}/zone"
    schema, landings = _stage_landings(spark, small, zone)
    out = f"{scratch}/out"
    q = st.stream_monthly_delay_rate(_stream(spark, schema, zone), landings, f"{out}/state", f"{out}/result",
                                     f"{out}/cp")
    q.awaitTermination()
    got = st.latest_result(spark, f"{out}/result")
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    want = monthly_scope_delay_rate(bz.bronze_rows(lines, landings))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_file_retention_reports_each_landing_once(spark, small, scratch):
    zone = f"{scratch}/zone"
    schema, landings = _stage_landings(spark, small, zone)
    out = f"{scratch}/out"
    q = st.stream_file_retention(_stream(spark, schema, zone), landings, f"{out}/report", f"{out}/cp")
    q.awaitTermination()
    q = st.stream_file_retention(_stream(spark, schema, zone), landings, f"{out}/report", f"{out}/cp")
    q.awaitTermination()
    got = st.retention_report(spark, f"{out}/report")
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    assert got.count() == lines.select("delivery_id").distinct().count()
    assert got.groupBy("delivery_id").count().where("count > 1").count() == 0
    assert got.agg(F.sum("rows_read")).first()[0] == lines.count()


def test_retention_batches_append_only_their_own_landings(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    landings = spark.read.parquet(f"{small}/extract_files.parquet")
    first, second = (r.delivery_id for r in lines.groupBy("delivery_id").count().where("count > 1").orderBy("delivery_id").limit(2).collect())
    out, number = f"{scratch}/out", F.monotonically_increasing_id() % 2
    split = lines.where(F.col("delivery_id") == second).coalesce(1).withColumn("half", number)
    parts = [
        lines.where(F.col("delivery_id") == first).unionByName(split.where("half = 0").drop("half")),
        split.where("half = 1").drop("half"),  # the rest of a landing that the first batch saw in part
    ]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/zone")
        stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/zone")
        st.stream_file_retention(stream, landings, f"{out}/report", f"{out}/cp").awaitTermination()
    stored = spark.read.parquet(f"{out}/report").groupBy("delivery_id").count()
    assert {r.delivery_id: r["count"] for r in stored.collect()} == {first: 1, second: 2}
    want = lines.where(F.col("delivery_id").isin(first, second)).groupBy("delivery_id").count()
    got = st.retention_report(spark, f"{out}/report")
    assert {r.delivery_id: r.rows_read for r in got.collect()} == {r.delivery_id: r["count"] for r in want.collect()}


def test_a_waiting_stream_follows_new_landings(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    log = spark.read.parquet(f"{small}/extract_files.parquet")
    middle = log.agg(F.percentile_approx("delivered_at", 0.5)).first()[0]
    parts = [log.where(F.col("delivered_at") <= F.lit(middle)), log.where(F.col("delivered_at") > F.lit(middle))]

    def land(part):
        part.write.mode("append").parquet(f"{scratch}/log")
        lines.join(part, "delivery_id", "left_semi").select(lines.columns).coalesce(1).write.mode("append").parquet(f"{scratch}/zone")

    land(parts[0])
    q = st.bronze_stream_ingest(
        spark.readStream.schema(lines.schema).parquet(f"{scratch}/zone"), lambda: spark.read.parquet(f"{scratch}/log"),
        f"{scratch}/store", f"{scratch}/bronze", f"{scratch}/cp", available_now=False,
    )
    q.processAllAvailable()
    land(parts[1])
    q.processAllAvailable()
    q.stop()
    st.settle_bronze(log, f"{scratch}/store", f"{scratch}/bronze")
    cols = [c for c in BRONZE_COLUMNS if c != "processing_timestamp"]
    got, want = bz.read_bronze(spark, f"{scratch}/bronze").select(cols), bz.bronze_rows(lines, log).select(cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_disruption_episodes_match_the_merged_flights_after_a_restart(spark, small, scratch):
    lines, log, airports = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("ontime_rows", "extract_files", "airports"))
    for part in (log.where("delivery_id % 2 = 0"), log.where("delivery_id % 2 = 1")):  # landings out of order, in two runs
        lines.join(part, "delivery_id", "left_semi").select(lines.columns).repartition(2).write.mode("append").parquet(f"{scratch}/zone")
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/zone")
        ds.follow_outcomes(stream, f"{scratch}/outcomes", f"{scratch}/cp").awaitTermination()
    quiet = 40000  # minutes; few flights are cancelled in the small tables
    got = {tuple(r) for r in ds.disruption_episodes(spark, f"{scratch}/outcomes", log, airports, quiet).collect()}

    offsets, spells = {a.airport_code: a.utc_offset_hours for a in airports.collect()}, []
    flights = revised_flight_upsert(lines, log).where("CANCELLED = 1 and ORIGIN in ('JFK', 'LGA', 'EWR')").collect()
    times = [(f.ORIGIN, dt.datetime.combine(f.FlightDate, dt.time()) + dt.timedelta(
        hours=f.CRS_DEP_TIME // 100 - offsets[f.ORIGIN], minutes=f.CRS_DEP_TIME % 100), f.OP_UNIQUE_CARRIER) for f in flights]
    for airport, at, carrier in sorted(times):
        if not spells or spells[-1][0] != airport or at - spells[-1][2] > dt.timedelta(minutes=quiet):
            spells.append([airport, at, at, 0, set()])
        spells[-1][2:4] = at, spells[-1][3] + 1
        spells[-1][4].add(carrier)
    assert got == {(a, start, end, n, len(c)) for a, start, end, n, c in spells} and any(n > 1 for *_, n, _ in spells)


def test_a_batch_adds_its_rows_without_rewriting_months(spark, small, scratch):
    lines, log = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("ontime_rows", "extract_files"))
    halves = lines.withColumn("half", F.monotonically_increasing_id() % 2)
    files = []
    for half in range(2):
        halves.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(f"{scratch}/zone")
        stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/zone")
        st.bronze_stream_ingest(stream, log, f"{scratch}/store", f"{scratch}/bronze", f"{scratch}/cp").awaitTermination()
        files.append(set(spark.read.parquet(f"{scratch}/bronze").inputFiles()))
    assert files[0] < files[1]

    # the checkpoint of a stop after the last batch's writes: that batch runs again
    shutil.copytree(f"{scratch}/cp", f"{scratch}/stopped", ignore=lambda folder, names: {"1", ".1.crc"} if folder.endswith("commits") else set())
    stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/zone")
    st.bronze_stream_ingest(stream, log, f"{scratch}/store", f"{scratch}/bronze", f"{scratch}/stopped").awaitTermination()
    assert set(spark.read.parquet(f"{scratch}/bronze").inputFiles()) != files[1]
    cols = [c for c in BRONZE_COLUMNS if c != "processing_timestamp"]
    got, want = bz.read_bronze(spark, f"{scratch}/bronze").select(cols), bz.bronze_rows(lines, log).select(cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_small_files_share_a_batch(spark, small, scratch):
    spark.read.parquet(f"{small}/ontime_rows.parquet").repartition(5).write.parquet(f"{scratch}/ontime_rows.parquet")
    sizes = []
    jobs.line_stream(spark, scratch).writeStream.foreachBatch(lambda batch, _: sizes.append(len(batch.inputFiles()))) \
        .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start().awaitTermination()
    assert len(sizes) == 1
