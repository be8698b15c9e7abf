"""Predict, from features known at dispatch, the probability that a shipment exceeds its contracted transit time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chainmart.analytics.logistics import contracted_days
from chainmart.models.catalog import Models
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.session import materialize, new_scratch_path, create_summary_df

log = logging.getLogger(__name__)

# SQL expression for each model feature. All are categorical and known when the shipment leaves the warehouse.
FEATURE_EXPRESSIONS = {
    "carrier": "carrier_id",
    "origin": "warehouse_id",
    "route": "concat(carrier_id, ' from ', warehouse_id)",
    "weekday": "string(weekday(ship_date))",
    "month": "string(month(ship_date))",
    "size": "string(floor(log2(1 + greatest(shipped_units, 0))))",
}

# Prior variance of each log-odds coefficient. It shrinks estimates for rare routes towards those of their carrier.
PRIOR_VARIANCE = 0.5


def label_late_shipments(fulfillment: DataFrame, carriers: DataFrame) -> DataFrame:
    """Label dated shipments that have a contracted transit time. ``was_late`` is null without a valid duration."""
    duration = col("fulfillment_duration_days")
    valid_shipments = fulfillment.dropna(subset=["shipment_id", "ship_date"])
    shipments_with_sla = lookup_join(
        valid_shipments, contracted_days(carriers).dropna(), ["carrier_id"], "inner"
    )
    return shipments_with_sla.withColumn(
        "was_late", when(duration >= 0, duration > col("contracted_days"))
    )


def train_risk_model(shipments: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on the shipments from `label_late_shipments` whose label was known before `cutoff`.

    Shipments with the same features and label are aggregated into one weighted row, so the optimizer iterates over a
    table that doesn't grow with the number of shipments.
    """
    delivered = shipments.filter(
        (col("ship_date") < cutoff) & (col("delivered_ts").cast("date") < cutoff)
    )
    observed_counts = (
        _with_features(delivered.dropna(subset="was_late"))
        .groupBy(*FEATURE_EXPRESSIONS, "was_late")
        .count()
    )
    # One pseudo-observation per class keeps the fit defined when the history is empty or has only one class.
    pseudo_counts = create_summary_df(
        shipments.sparkSession,
        [(True, 1), (False, 1)],
        "was_late boolean, count bigint",
    )
    training_data = materialize(
        union_by_name([observed_counts, pseudo_counts]).withColumn(
            "label", col("was_late").cast("double")
        )
    )

    reg_param = 1 / (PRIOR_VARIANCE * training_data.agg(F.sum("count")).first()[0])
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURE_EXPRESSIONS),
                outputCol="features",
                numFeatures=2**14,
            ),
            LogisticRegression(
                weightCol="count", regParam=reg_param, standardization=False, tol=1e-3
            ),
        ]
    ).fit(training_data)


def score_shipments(shipments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``late_probability`` to staged shipments. Use `PipelineModel.load` to load a saved model."""
    scored = model.transform(_with_features(shipments))
    return scored.select(
        *shipments.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def late_delivery_risk(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on data before `cutoff`, save the model to the new directory `output_dir`, and score later shipments."""
    models = Models(spark, location)
    labelled = label_late_shipments(
        models["fact_shipment_fulfillment"], models["dim_carriers"]
    )
    dispatch_columns = (
        "shipment_id",
        "carrier_id",
        "warehouse_id",
        "ship_date",
        "shipped_units",
    )
    shipments = materialize(
        labelled.select(*dispatch_columns, "delivered_ts", "was_late")
    )
    model = train_risk_model(shipments, cutoff)
    model_dir = output_dir or new_scratch_path(spark, "late-delivery-model")
    model.save(model_dir)
    log.info("The delivery risk model is stored in %s", model_dir)
    scored = score_shipments(shipments.filter(col("ship_date") >= cutoff), model)
    return scored.select("shipment_id", "carrier_id", "late_probability", "was_late")


def _with_features(shipments: DataFrame) -> DataFrame:
    return shipments.withColumns(
        {
            feature: expr(expression)
            for feature, expression in FEATURE_EXPRESSIONS.items()
        }
    )
