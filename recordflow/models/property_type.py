"""Predict a listing's property type from its title, rooms and size using naive Bayes.

The model is a table of count-based weights by token and type, so it supports any number of types.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from recordflow.functions.text import title_words
from recordflow.models.training import held_out, save_models
from recordflow.operators.skew import salted_join
from recordflow.operators.versions import latest_version
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import materialize

_MODEL_NAME = "property_type"
_MODEL_TABLE = "type_model"
_SMOOTHING = 0.05
# Vocabulary size assumed for additive smoothing, including unseen tokens.
_NOMINAL_VOCABULARY_SIZE = 1 << 14


def _tokens() -> Column:
    """Build a listing's tokens. ``:any`` is always included so that every type is scored even if no other token matches."""
    attribute_tokens = array(
        expr("concat_ws(':', 'has', isnull(rooms_bed), isnull(rooms_bath))"),
        expr("concat_ws(':', ':size', floor(2 * ln(living_area)))"),
        lit(":any"),
    )
    return concat(title_words(col("title")), attribute_tokens)


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so that sums do not depend on aggregation order."""
    return F.round(log(value) * 1e6).cast("bigint")


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes model. Each ``weights`` row holds a type's ``prior`` and per-token ``cost``, and one token's ``gain``."""

    weights: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> "TypeModel":
        """Fit the model on the listings with a non-null property type."""
        train_df = listings.filter("property_type IS NOT NULL").select(
            col("property_type").alias("type"), _tokens().alias("tokens")
        )
        type_stats = train_df.groupBy("type").agg(
            _fixed_point_log(count("*")).alias("prior"),
            _fixed_point_log(
                F.sum(size("tokens") - 1) + _SMOOTHING * _NOMINAL_VOCABULARY_SIZE
            ).alias("cost"),
        )
        gain = when(col("token") == ":any", 0).otherwise(
            _fixed_point_log(1 + count("*") / _SMOOTHING)
        )
        token_occurrences = train_df.select("type", explode("tokens").alias("token"))
        gains = token_occurrences.groupBy("type", "token").agg(gain.alias("gain"))
        return cls(salted_join(gains, type_stats, ["type"], "inner"))

    @classmethod
    def load(cls, store: Store) -> "TypeModel":
        return cls(store.read(_MODEL_TABLE))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_type``, which is null only if the model is empty. Expects one row per listing."""
        weight_struct = struct("type", "prior", "cost", "gain")
        weights_by_token = self.weights.groupBy("token").agg(
            collect_list(weight_struct).alias("votes")
        )
        tokens = listings.select("listing_id", _tokens().alias("tokens"))
        tokens = tokens.select(
            "listing_id",
            (size("tokens") - 1).alias("length"),
            explode("tokens").alias("token"),
        )
        predictions = (
            salted_join(tokens, weights_by_token, ["token"], "inner")
            .select("listing_id", "length", inline("votes"))
            .groupBy("listing_id", "type")
            .agg(expr("max(prior - length * cost) + sum(gain) AS score"))
            .groupBy("listing_id")
            .agg(F.max(struct("score", "type"))["type"].alias("predicted_type"))
        )
        return listings.join(predictions, "listing_id", "left")


def property_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier and predict a property type for every held-out or unlabeled listing.

    The model is saved for ``TypeModel.load``. Its held-out accuracy per type is saved as ``type_model_quality``.
    """
    latest = latest_version(read_table(spark, data_dir, "listing_version"))
    listings = materialize(
        latest.select(
            "listing_id",
            "property_type",
            "title",
            "rooms_bed",
            "rooms_bath",
            "living_area",
        )
    )
    store = open_store(spark, data_dir, out_dir)
    weights = store.write(
        _MODEL_TABLE, TypeModel.fit(listings.filter(~held_out())).weights
    )
    predictions = TypeModel(weights.read(spark)).predict(
        listings.filter(held_out() | col("property_type").isNull())
    )
    predictions = materialize(
        predictions.select("listing_id", "property_type", "predicted_type")
    )
    metrics = (
        predictions.filter("property_type IS NOT NULL")
        .groupBy("property_type")
        .agg(
            count("*").alias("held_out"),
            expr("avg(int(predicted_type = property_type)) AS accuracy"),
        )
    )
    save_models(
        store,
        _MODEL_NAME,
        {},
        Changes(replace={_MODEL_TABLE: weights, "type_model_quality": metrics}),
    )
    return predictions
