"""Estimate asking prices from size, property type and location.

A linear model predicts the log price per square metre from deal type, currency and property type.
A regression tree is then fitted to the residuals using location, size and rooms. Residuals are clipped
so that placeholder prices and order-of-magnitude typos have limited effect on a neighbourhood's estimate.
"""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    lit,
    percentile_approx,
    when,
)

from recordflow.functions.points import has_valid_coordinates
from recordflow.models.training import held_out, save_models, saved_facts
from recordflow.operators.skew import salted_join
from recordflow.reports.prices import SEGMENT, unit_prices
from recordflow.schemas import POINT_COLUMNS, ROOM_COLUMNS
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store
from recordflow.sources.workspace import materialize

_MODEL_NAME = "price"
_MAX_RESIDUAL = 1.5
# Sentinel for missing numeric features. It is outside every valid range, so a tree can isolate it.
_MISSING_VALUE = -999.0


def _with_features(listings: DataFrame) -> DataFrame:
    numeric_cols = [
        *(when(has_valid_coordinates(), F.col(axis)) for axis in POINT_COLUMNS),
        F.col("living_area"),
        *map(F.col, ROOM_COLUMNS),
    ]
    numeric_features = array_to_vector(
        array(
            *(coalesce(col.cast("double"), lit(_MISSING_VALUE)) for col in numeric_cols)
        )
    )
    hasher = FeatureHasher(
        inputCols=[*SEGMENT, "terms"], outputCol="segment", numFeatures=512
    )
    return hasher.transform(
        listings.withColumns(
            {"details": numeric_features, "terms": concat("deal_type", "currency")}
        )
    )


@dataclass(frozen=True)
class PriceModel:
    level: GeneralizedLinearRegressionModel
    adjustment: DecisionTreeRegressionModel

    @classmethod
    def fit(cls, listings: DataFrame) -> "PriceModel":
        """Fit the model. Listings must have a positive price and area."""
        train_df = _with_features(listings).withColumn(
            "label", expr("ln(price / double(living_area))")
        )
        linear_model = GeneralizedLinearRegression(
            featuresCol="segment", predictionCol="level", regParam=1e-3
        ).fit(train_df)
        clipped_residual = expr(
            f"greatest(-{_MAX_RESIDUAL}D, least({_MAX_RESIDUAL}D, label - level))"
        )
        tree = DecisionTreeRegressor(
            featuresCol="details",
            predictionCol="adjustment",
            maxDepth=8,
            maxBins=128,
            minInstancesPerNode=15,
            seed=1,
        )
        return cls(
            linear_model,
            tree.fit(
                linear_model.transform(train_df).withColumn("label", clipped_residual)
            ),
        )

    @classmethod
    def load(cls, store: Store) -> "PriceModel":
        paths = saved_facts(store, _MODEL_NAME)["parts"]
        return cls(
            GeneralizedLinearRegressionModel.load(paths["level"]),
            DecisionTreeRegressionModel.load(paths["adjustment"]),
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price`` in each listing's own currency. Listings must have a positive area."""
        scored = self.adjustment.transform(
            self.level.transform(_with_features(listings))
        )
        return scored.selectExpr(
            *listings.columns,
            "exp(level + adjustment) * living_area AS predicted_price",
        )


def _evaluate_predictions(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the median absolute log error of the model and of a baseline (median price per deal type and currency)."""
    group_keys = ["deal_type", "currency"]
    median_price = percentile_approx("price", 0.5).alias("usual_price")
    baseline_price = coalesce("usual_price", train_df.agg(median_price).scalar())
    with_baseline = salted_join(
        predictions, train_df.groupBy(*group_keys).agg(median_price), group_keys
    ).withColumn("usual", baseline_price)
    return with_baseline.selectExpr(
        "count(*) AS held_out",
        "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS model_error",
        "percentile_approx(abs(ln(usual / price)), 0.5) AS baseline_error",
    )


def price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the asking price model and return predictions for the held-out listings.

    The model is saved for ``PriceModel.load``. The model and baseline errors are saved as ``price_model_quality``.
    """
    columns = [
        "listing_id",
        "price",
        *SEGMENT,
        *POINT_COLUMNS,
        "living_area",
        *ROOM_COLUMNS,
    ]
    listings = materialize(
        unit_prices(spark, data_dir)
        .dropna(subset=["deal_type", "currency"])
        .select(columns)
    )
    train_df = listings.filter(~held_out())
    test_df = listings.filter(held_out())
    if train_df.isEmpty():
        submodels = {}
        predictions = test_df.withColumn("predicted_price", lit(1.0))
    else:
        model = PriceModel.fit(train_df)
        submodels = vars(model)
        predictions = model.predict(test_df)
    metrics_update = Changes(
        replace={"price_model_quality": _evaluate_predictions(train_df, predictions)}
    )
    save_models(
        open_store(spark, data_dir, out_dir), _MODEL_NAME, submodels, metrics_update
    )
    return predictions.select("listing_id", "price", "predicted_price")
