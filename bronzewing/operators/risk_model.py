"""A delay-risk model: the chance that a scope flight arrives 15+ minutes late.

Trained with Spark ML on earlier months and scored on later ones, using only
facts known before departure (month, weekday, weekend and holiday flags,
scheduled hour at the scope end, airline, airports, distance and scheduled
block time). Categorical facts are one-hot encoded; the logistic regression
is fitted by distributed L-BFGS, so training data never leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzewing.functions.flight import is_one

CATEGORICAL = ("OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "MONTH", "DayOfWeek", "dep_hour")
NUMERIC = ("IsWeekend", "IsPublicHoliday", "DISTANCE", "CRS_ELAPSED_TIME")
IDENTITY = ("FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")


def model_rows(bronze: DataFrame) -> DataFrame:
    """Flights that operated (not cancelled, not diverted) with model inputs; NULLs made explicit."""
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias(f"c_{c}") for c in CATEGORICAL[:-1]]
    hour = F.coalesce(F.expr("sort_time div 100").cast("string"), F.lit("NULL")).alias("c_dep_hour")
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"n_{c}") for c in NUMERIC]
    missing = [F.col(c).isNull().cast("double").alias(f"m_{c}") for c in ("DISTANCE", "CRS_ELAPSED_TIME")]
    return (
        bronze.where(~is_one(F.col("CANCELLED")) & ~is_one(F.col("DIVERTED")))
        .select(*IDENTITY, "year_month", "is_delayed_15", *cats, hour, *nums, *missing)
    )


def delay_risk_pipeline() -> Pipeline:
    """Index and one-hot encode categories, assemble, fit a regularised logistic regression."""
    idx = [f"c_{c}" for c in CATEGORICAL]
    indexers = StringIndexer(inputCols=idx, outputCols=[f"{c}_i" for c in idx], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in idx], outputCols=[f"{c}_v" for c in idx],
                            handleInvalid="keep")
    features = [f"{c}_v" for c in idx] + [f"n_{c}" for c in NUMERIC] + ["m_DISTANCE", "m_CRS_ELAPSED_TIME"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0, maxIter=50, standardization=True)
    return Pipeline(stages=[indexers, encoder, assembler, lr])


def delay_risk_model(
    bronze: DataFrame,
    train_months=("2023-01", "2024-06"),
    test_months=("2024-07", "2024-12"),
) -> DataFrame:
    """Fit on the training months and score every test-month flight: identity, label and score."""
    rows = model_rows(bronze).withColumn("label", F.col("is_delayed_15").cast("double"))
    rows = rows.where(F.rlike("year_month", F.lit("^[0-9]{4}-[0-9]{2}$")))  # text order places a year alone before its months
    train = rows.where(F.col("year_month").between(*train_months))
    test = rows.where(F.col("year_month").between(*test_months))
    model = delay_risk_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select(
        *IDENTITY, "is_delayed_15", vector_to_array("probability")[1].alias("score")
    )
