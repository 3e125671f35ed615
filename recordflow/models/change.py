"""Forecast which listings will change soon, so that crawls can prioritize them.

The model is trained on snapshots of each listing's history taken one, two and three horizons
before the cutoff. The label is whether a new version followed within one horizon.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from recordflow.functions.times import seconds_between, timestamp_literal
from recordflow.models.training import (
    fit_logistic,
    logistic_probability,
    roc_auc,
    save_models,
    saved_facts,
)
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import materialize

DEFAULT_CUTOFF = datetime(2023, 12, 3)
HORIZON = timedelta(days=28)

_MODEL_NAME = "change"
_PAST_HORIZONS = 3


def _build_snapshots(
    history: DataFrame, cutoff: datetime, past_horizons: int
) -> DataFrame:
    """Build each listing's point-in-time ``features`` and ``label`` at the cutoff (``back`` = 0) and earlier horizons."""
    horizons_ago = (
        seconds_between(col("created_at"), timestamp_literal(cutoff)).cast("double")
        / HORIZON.total_seconds()
    )
    version_ages = (
        history.filter("created_at IS NOT NULL")
        .withColumn("back", explode(sequence(lit(0), lit(past_horizons))))
        .select("listing_id", "back", (horizons_ago - col("back")).alias("age"))
    )
    listing_stats = version_ages.groupBy("listing_id", "back").agg(
        expr("count_if(age > 0) AS versions_before"),
        expr("count_if(age > 0 AND age <= 3) AS recent_versions"),
        expr("min(IF(age > 0, age, NULL)) AS quiet_for"),
        expr("max(age) AS listed_for"),
        expr("bool_or(age <= 0 AND age > -1) AS label"),
    )
    features = """array(
        ln(versions_before), ln(1 + recent_versions), ln(0.25 + quiet_for), ln(0.25 + listed_for), ln(change_rate)
    )"""
    return (
        listing_stats.filter("versions_before > 0")
        .withColumn("change_rate", expr("(versions_before - 0.7D) / (listed_for + 2)"))
        .select(
            "listing_id",
            "back",
            "versions_before",
            "change_rate",
            expr(features).alias("features"),
            "label",
        )
    )


def _score_snapshots(
    snapshots: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score the cutoff snapshots, falling back to each listing's smoothed change rate if there is no model."""
    probability = (
        logistic_probability(model) if model else expr("1 - exp(-change_rate)")
    )
    return snapshots.filter("back = 0").withColumn("change_probability", probability)


def forecast_with_saved_model(
    store: Store, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score a history as of any cutoff with the model saved by ``change_forecast``."""
    model_path = saved_facts(store, _MODEL_NAME)["parts"].get("classifier")
    scored = _score_snapshots(
        _build_snapshots(history, cutoff, 0),
        LogisticRegressionModel.load(model_path) if model_path else None,
    )
    return scored.select("listing_id", "versions_before", "change_probability")


def change_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on pre-cutoff history and predict each listing's probability of a new version within ``HORIZON``.

    Versions from the cutoff onward are used only for evaluation. The metrics are saved as ``change_model_quality``.
    """
    snapshots = materialize(
        _build_snapshots(
            read_table(spark, data_dir, "listing_version"), cutoff, _PAST_HORIZONS
        )
    )
    model = fit_logistic(snapshots.filter("back > 0"))
    scored = _score_snapshots(snapshots, model)
    metrics_update = Changes(
        replace={"change_model_quality": roc_auc(scored, "change_probability", "label")}
    )
    save_models(
        open_store(spark, data_dir, out_dir),
        _MODEL_NAME,
        {"classifier": model} if model else {},
        metrics_update,
    )
    return scored.select("listing_id", "versions_before", "change_probability")
