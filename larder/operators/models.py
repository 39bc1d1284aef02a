"""Model passes: the periodic baseline+anomaly run and the supervised forecaster.

``model_run`` is the scheduled batch pass: one output row per series with the
rolling baseline forecast and the isolation-forest score of its latest day.
``train_forecaster`` fits a Spark ML random forest on leakage-free lag
features and predicts a chronological holdout; training is distributed by
Spark ML (trees are grown from partitioned feature histograms, not on the
driver).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import to_instant, ts_lit, utc_month
from larder.operators.isolation import daily_arrays, latest_day_score
from larder.operators.series import SERIES, demand_features, with_week_earlier

MODEL_LABEL = "isolation_forest+rolling_baseline"
FEATURES = ["demand_lag_1", "demand_lag_7", "rolling_demand_7", "day_of_week"]


def model_run(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """One row per series of the 30-day window: baseline forecast and score."""
    recent_sums = F.reverse(F.slice(F.reverse("sums"), 1, 7))
    return daily_arrays(fact_demand, as_of).select(
        *SERIES,
        ts_lit(to_instant(as_of)).alias("generated_at"),
        (F.aggregate(recent_sums, F.lit(0.0), lambda total, x: total + x) / F.size(recent_sums)).alias("predicted_demand"),
        latest_day_score("sums").alias("anomaly_score"),
        F.lit(MODEL_LABEL).alias("model"),
    )


def write_model_outputs(outputs: DataFrame, path: str) -> None:
    """Append one pass to the model outputs table, partitioned by month.

    Each pass lands in its own ``run`` partition and replaces only that
    partition, so re-running a pass with the same ``as_of`` leaves one copy.
    """
    (
        outputs.withColumn("generated_month", utc_month("generated_at"))
        .withColumn("run", F.date_format("generated_at", "yyyyMMdd'T'HHmmss"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("generated_month", "run")
        .parquet(path)
    )


def read_model_outputs(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("generated_month", "run")


def with_previous_forecast(outputs: DataFrame) -> DataFrame:
    """Model outputs with the forecast of the same series' latest earlier pass, null at its first."""
    earlier = Window.partitionBy(*SERIES).orderBy("generated_at")
    return outputs.select(*SERIES, "generated_at", "predicted_demand", "anomaly_score",
                          F.lag("predicted_demand").over(earlier).alias("previous_demand"))


def forecast_table(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Demand features of every series-day up to ``as_of``, and ``earlier``, the demand a week before.

    Training reads the rows many times, so callers store the table first.
    """
    rows = with_week_earlier(demand_features(fact_demand)).where(F.col("day") <= F.lit(to_instant(as_of).date()))
    return rows.select(*SERIES, "day", "quantity", "earlier", *(F.col(c).cast("double").alias(c) for c in FEATURES))


def split_holdout(table: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows) of a forecast table; the last week is held out."""
    first_holdout = F.lit(to_instant(as_of).date() - timedelta(days=7))
    return table.where(F.col("day") < first_holdout), table.where(F.col("day") >= first_holdout)


def forecaster_spec(max_depth: int = 8) -> Pipeline:
    """A forest whose trees stop at ``max_depth`` levels; deeper ones cost more and fit noise in the daily sums."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"{c}_imp" for c in FEATURES], outputCol="features"),
            RandomForestRegressor(
                featuresCol="features",
                labelCol="quantity",
                predictionCol="prediction",
                numTrees=60,
                minInstancesPerNode=2,
                maxDepth=max_depth,
                featureSubsetStrategy="all",
                seed=42,
            ),
        ]
    )


def training_means(train: DataFrame) -> dict[str, float]:
    """Mean of each feature over the training rows (0 where a feature has no value).

    One global aggregate; the single result row is all that reaches the driver.
    """
    row = train.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    return {c: (row[c] if row is not None and row[c] is not None else 0.0) for c in FEATURES}


def impute(df: DataFrame, means: dict[str, float]) -> DataFrame:
    return df.select(
        "*", *[F.coalesce(c, F.lit(means[c])).alias(f"{c}_imp") for c in FEATURES]
    )


def train_forecaster(table: DataFrame, as_of=None, model_path: str | None = None):
    """Fit on the rows of a forecast table before the holdout week.

    Returns the model and the holdout rows with their prediction.  Missing lag
    features are replaced by their training means (an imputation fitted on the
    training rows only, so the holdout leaks nothing).
    """
    train, holdout = split_holdout(table, as_of)
    means = training_means(train)
    model = forecaster_spec().fit(impute(train, means))
    if model_path:
        model.write().overwrite().save(model_path)
    return model, model.transform(impute(holdout, means)).select(*table.columns, "prediction")


def load_forecaster(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """MAE and MAPE of the forest and two baselines on the holdout rows."""
    cases = F.array(
        F.struct(F.lit("random_forest").alias("model"), F.col("prediction").alias("p")),
        F.struct(F.lit("rolling_mean_7").alias("model"),
                 F.coalesce(F.col("rolling_demand_7"), F.lit(0.0)).alias("p")),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("earlier").alias("p")),
    )
    long = predictions.select("quantity", F.explode(cases).alias("c")).select(
        "quantity", F.col("c.model").alias("model"), F.col("c.p").alias("p")
    ).where(F.col("p").isNotNull())
    err = F.abs(F.col("quantity") - F.col("p"))
    return long.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("quantity") > 0, err / F.col("quantity"))).alias("mape"),
    )
