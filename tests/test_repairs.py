"""Files and tables, made up for these tests, whose columns differ from the usual ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bronzewing import jobs
from bronzewing.plans.bronze import BRONZE_SCHEMA, bronze_audit, read_bronze, write_bronze


def test_audit_fails_on_a_stored_table_without_a_column(spark, scratch):
    path = os.path.join(scratch, "table")
    write_bronze(_one_row(spark, BRONZE_SCHEMA), path)
    assert bronze_audit(read_bronze(spark, path)).count() > 1
    spark.read.parquet(path).drop("IsPublicHoliday").write.partitionBy("year_month").parquet(f"{path}-less")
    assert [tuple(r) for r in bronze_audit(read_bronze(spark, f"{path}-less")).collect()] == [("schema", "false", "FAIL")]


def _one_row(spark, schema):
    """A row of nulls in January 2023."""
    empty = spark.createDataFrame([], schema)
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema])
    return row.withColumn("year_month", F.lit("2023-01"))


def test_the_input_preview_shows_three_lines(spark, small):
    rows = jobs.input_preview(spark, small).collect()
    assert len(rows) == 3 and list(rows[0].asDict()) == ["YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "ARR_DELAY_NEW"]
    jobs.input_profile(spark, small)
    written = spark.read.json(f"{jobs.work_root(spark)}/bronzewing/input-preview-*")
    assert written.count() % 3 == 0 and {r.ORIGIN for r in written.collect()} <= {r.ORIGIN for r in jobs.current(spark, small).collect()}
