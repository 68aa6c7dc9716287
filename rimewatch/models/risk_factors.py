"""Logistic regression of out-of-range temperatures on operating conditions."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rimewatch.operators.rows import constant_rows
from rimewatch.plans.readings import filter_eligible, is_out_of_range
from rimewatch.sources.tables import VersionedTable

MEASURED_FEATURES = ("humidity_pct", "vibration_mm_s", "motor_current_a")
FEATURES = (*MEASURED_FEATURES, "is_idle")
# L2 regularisation: loss = mean logistic loss + RIDGE_PENALTY / 2 * sum of squared coefficients.
RIDGE_PENALTY = 0.01


def operating_conditions(qualified_df: DataFrame) -> DataFrame:
    """Return the features and ``label`` of each eligible reading with no missing measurements."""
    return (
        filter_eligible(qualified_df)
        .dropna(subset=["temperature_c", *MEASURED_FEATURES])
        .select(
            *(F.col(name).cast("double") for name in MEASURED_FEATURES),
            F.col("state").eqNullSafe("IDLE").cast("double").alias("is_idle"),
            is_out_of_range().cast("double").alias("label"),
        )
    )


def fit_risk_factors(
    qualified_df: DataFrame, saved_models: VersionedTable
) -> DataFrame:
    """Fit and publish the model with its scaling stages; return one row per coefficient.

    Features are standardised, so their coefficients are comparable. Training requires both
    classes: if either is missing, no model is saved and the result is empty.
    """
    training_df = operating_conditions(qualified_df)
    feature_stats = (
        F.struct(
            F.avg(name).alias("mean"),
            F.stddev_pop(name).alias("deviation"),
            (F.min(name) < F.max(name)).alias("varies"),
        ).alias(name)
        for name in FEATURES
    )
    summary = training_df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        *feature_stats,
    ).first()
    counts = {"training_count": summary.rows, "out_of_range_count": summary.positives}

    def to_dataframe(coefficients: dict[str, float]) -> DataFrame:
        records = (
            {"feature": k, "coefficient": v, **counts} for k, v in coefficients.items()
        )
        return constant_rows(qualified_df.sparkSession, *records)

    if summary.positives in (0, summary.rows):
        return to_dataframe({"intercept": 0.0}).limit(0)

    scaling_stages = _scaling_stages(summary)
    regression = LogisticRegression(
        regParam=RIDGE_PENALTY, standardization=False, family="binomial"
    )
    model = regression.fit(PipelineModel(scaling_stages).transform(training_df))
    staging_folder = saved_models.folder.staging()
    PipelineModel([*scaling_stages, model]).save(staging_folder.path)
    saved_models.publish(staging_folder)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return to_dataframe({**weights, "intercept": model.intercept})


def _scaling_stages(summary: Row) -> list[SQLTransformer | VectorAssembler]:
    """Build stages that standardise by population stddev; Spark's scaler uses sample stddev."""

    def build_z_score_sql(name: str) -> str:
        mean, stddev, has_variance = summary[name]
        return f"({name} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"

    scaled_sql = ", ".join(
        f"{build_z_score_sql(name)} AS scaled_{name}" for name in FEATURES
    )
    return [
        SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"scaled_{name}" for name in FEATURES], outputCol="features"
        ),
    ]
