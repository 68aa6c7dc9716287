"""Predict the risk that an in-range machine enters a sustained excursion within five minutes.

Features use only the current and previous reading, so a reading can be scored as soon as it
arrives. The model is trained on the first half of the history and evaluated on the second.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import MICROS_PER_SECOND, seconds_between
from rimewatch.operators.ordered import with_lag, with_running_aggregate
from rimewatch.operators.rows import constant_rows
from rimewatch.operators.slicing import Ordering, magnitude_band
from rimewatch.plans.excursions import MACHINE_SEQUENCE, MAX_GAP_SECONDS
from rimewatch.plans.readings import filter_eligible, is_out_of_range
from rimewatch.session import materialize
from rimewatch.sources.files import write_evidence
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable

HORIZON_SECONDS = 300
RIDGE_PENALTY = 0.01
# Distance from a threshold at which closeness decays to 1/e.
CLOSENESS_SCALE_C = 2.0

FEATURES = (
    "vibration",
    "previous_vibration",
    "is_idle",
    "upper_closeness",
    "lower_closeness",
    "warming",
    "cooling",
    "was_out_of_range",
    "log_interval",
)


def labelled_candidates(qualified_df: DataFrame) -> DataFrame:
    """Return in-range readings with their features and the ``went_out`` label.

    The label is true if two consecutive out-of-range readings follow within the horizon.
    """
    readings_df = filter_eligible(qualified_df).select(
        *MACHINE_SEQUENCE.keys,
        *MACHINE_SEQUENCE.by,
        F.col("temperature_c").cast("double").alias("temperature"),
        F.coalesce(F.col("vibration_mm_s").cast("double"), F.lit(0.0)).alias(
            "vibration_mm_s"
        ),
        F.col("state").eqNullSafe("IDLE").cast("double").alias("is_idle"),
        _bound_proximity(F.col("threshold_max_c") - F.col("temperature_c")).alias(
            "upper_closeness"
        ),
        _bound_proximity(F.col("temperature_c") - F.col("threshold_min_c")).alias(
            "lower_closeness"
        ),
        is_out_of_range().alias("is_out"),
    )
    lag_struct = F.struct("event_time", "temperature", "vibration_mm_s", "is_out")
    lagged_df = materialize(
        with_lag(readings_df, MACHINE_SEQUENCE, "before", lag_struct)
    )

    second_out_at = F.when(
        F.col("is_out") & F.col("before.is_out"), F.col("event_time")
    )
    reverse_ordering = Ordering(
        MACHINE_SEQUENCE.keys, MACHINE_SEQUENCE.by, descending=True
    )
    interval = seconds_between("before.event_time", "event_time")
    is_continuous = interval <= MAX_GAP_SECONDS
    temperature_delta = F.when(
        is_continuous & ~F.col("before.is_out"),
        F.col("temperature") - F.col("before.temperature"),
    )
    features = {
        "vibration": _log_scale_positive(F.col("vibration_mm_s")),
        "previous_vibration": _log_scale_positive(
            F.when(is_continuous, F.col("before.vibration_mm_s")).otherwise(
                F.col("vibration_mm_s")
            )
        ),
        "warming": _log_scale_positive(temperature_delta),
        "cooling": _log_scale_positive(-temperature_delta),
        "was_out_of_range": F.when(
            is_continuous & F.col("before.is_out"), 1.0
        ).otherwise(0.0),
        "log_interval": _log_scale_positive(F.least(interval, F.lit(MAX_GAP_SECONDS))),
    }
    went_out = seconds_between("event_time", "lasting_at") <= HORIZON_SECONDS
    return (
        with_running_aggregate(
            lagged_df, reverse_ordering, "lasting_at", second_out_at, F.min
        )
        .where(F.col("temperature").isNotNull() & ~F.col("is_out"))
        .withColumns({**features, "went_out": F.coalesce(went_out, F.lit(False))})
        .select(
            "raw_hash",
            "machine_id",
            "event_time",
            "went_out",
            "vibration_mm_s",
            *FEATURES,
        )
    )


def train(candidates_df: DataFrame) -> PipelineModel:
    """Fit the model, adding one all-zero row per class as a prior so any history can be fitted."""
    prior_df = constant_rows(
        candidates_df.sparkSession,
        *({**dict.fromkeys(FEATURES, 0.0), "label": label} for label in (0.0, 1.0)),
    )
    training_df = candidates_df.select(
        *FEATURES, F.col("went_out").cast("double").alias("label")
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=RIDGE_PENALTY, family="binomial", tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df.unionByName(prior_df))


def score(model: PipelineModel, candidates_df: DataFrame) -> DataFrame:
    """Add ``risk_score``, the predicted probability of a sustained excursion."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(candidates_df).select(
        *candidates_df.columns, risk.alias("risk_score")
    )


def area_under_roc(df: DataFrame, score_cols: list[str], label_col: str) -> DataFrame:
    """Compute the exact ROC AUC of each score column, counting ties as half.

    The AUC is null unless both classes are present.
    """
    histogram_df = (
        df.unpivot([label_col], score_cols, "score", "value")
        .groupBy("score", "value")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    by_value = Ordering(("score",), ("value",), band=magnitude_band)
    ranked_df = with_running_aggregate(
        histogram_df, by_value, "misses_up_to", F.col("misses"), F.sum
    )
    u_statistic = F.sum(F.col("hits") * (F.col("misses_up_to") - F.col("misses") / 2))
    return ranked_df.groupBy("score").agg(
        F.try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses")).alias(
            "area_under_roc"
        ),
        F.sum("hits").alias("positive_count"),
        F.sum("misses").alias("negative_count"),
    )


def backtest(
    qualified_df: DataFrame, saved_models: VersionedTable, evidence_folder: Folder
) -> DataFrame:
    """Train on the first half of the history, publish the model, and score the second half.

    Writes the ROC AUC of the model and of a vibration-only baseline to ``evidence_folder``.
    """
    micros = F.unix_micros("event_time")
    # Keep the midpoint doubled so that it is an integer number of microseconds.
    doubled_cutoff = F.lit(qualified_df.agg(F.min(micros) + F.max(micros)).first()[0])
    candidates_df = materialize(labelled_candidates(qualified_df))
    # Avoid leakage: labels just before the cutoff depend on readings after it.
    is_training_row = (
        micros + HORIZON_SECONDS * MICROS_PER_SECOND
    ) * 2 < doubled_cutoff
    staging_folder = saved_models.folder.staging()
    train(candidates_df.where(is_training_row)).save(staging_folder.path)
    model = PipelineModel.load(saved_models.publish(staging_folder).path)
    scored_df = score(model, candidates_df.where(micros * 2 >= doubled_cutoff))
    write_evidence(
        area_under_roc(scored_df, ["risk_score", "vibration_mm_s"], "went_out"),
        evidence_folder,
    )
    return scored_df.select(
        "raw_hash", "machine_id", "event_time", "went_out", "risk_score"
    )


def _bound_proximity(margin: Column) -> Column:
    """Return 1 at a threshold, decaying exponentially with distance; 0 if there is no threshold."""
    return F.coalesce(F.exp(-F.abs(margin) / CLOSENESS_SCALE_C), F.lit(0.0))


def _log_scale_positive(value: Column) -> Column:
    """Apply log1p to limit the influence of outliers; negative and null values become 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))
