"""Re-delivered files: what each landing of a path changed against the one before.

Lines are compared as multisets of their 31 text fields. Each line is
counted once for its own landing and once, with the opposite role, for the
next landing of the same path (a generator doubles the row, no self-join),
then one aggregation per (path, landing, line) gives both counts; added and
removed lines are the positive parts of their difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.operators.joins import attach
from bronzewing.sources.landings import landing_order, lines_per_landing


def delivery_revisions(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landing of a path landed two or more times: order, lines, added and removed."""
    order = landing_order(landings).where(F.col("landings") >= 2)
    tagged = attach(lines.select("delivery_id", *EXTRACT_COLUMNS),
                    order.select("delivery_id", "file_path", "landing_no"), "delivery_id")
    roles = F.array(
        F.struct(F.col("landing_no").alias("no"), F.lit(1).alias("new"), F.lit(0).alias("old")),
        F.struct((F.col("landing_no") + 1).alias("no"), F.lit(0).alias("new"), F.lit(1).alias("old")),
    )
    per_line = (
        tagged.select("file_path", *EXTRACT_COLUMNS, F.explode(roles).alias("r"))
        .groupBy("file_path", F.col("r.no").alias("landing_no"), *EXTRACT_COLUMNS)
        .agg(F.sum("r.new").alias("n_new"), F.sum("r.old").alias("n_old"))
    )
    diffs = per_line.groupBy("file_path", "landing_no").agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).cast("bigint").alias("removed"),
    )
    counts = lines_per_landing(lines)
    first = F.col("landing_no") == 1
    return (
        order.join(counts, "delivery_id", "left")
        .join(diffs, ["file_path", "landing_no"], "left")
        .select(
            "file_path", "delivery_id", "delivered_at", "landing_no",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows"),
            F.when(first, F.lit(None)).otherwise(F.coalesce("added", F.lit(0))).cast("bigint").alias("added"),
            F.when(first, F.lit(None)).otherwise(F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed"),
        )
    )
