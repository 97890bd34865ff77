"""Predict the probability that an order will be refunded, using features available at checkout."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.text import tag_values

# Channels, tags and discount code types are hashed, so model size is independent of their cardinality.
_NUM_HASH_FEATURES = 1 << 10
_NUMERIC_FEATURES = ["log_gross", "log_lines", "has_code"]

# Divided by the order count to get the L2 penalty, so rare tags' coefficients shrink less as the data grows.
_PRIOR_STRENGTH = 4.0


def _prefixed(prefix: str, array_col: str) -> Column:
    distinct_values = F.coalesce(
        F.array_distinct(F.array_compact(array_col)), F.array()
    )
    return F.transform(
        distinct_values, lambda value: F.concat(F.lit(f"{prefix}:"), value)
    )


def build_checkout_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's timestamp and features. To avoid leakage, only fields fixed at checkout are used."""
    baskets = lines.groupBy("order_id").agg(
        *alias_columns(gross_cents=F.sum("line_price_cents"), lines=F.count("*"))
    )
    categorical_features = F.concat(
        tag_values(channel=F.col("app_id")),
        _prefixed("tag", "tags"),
        _prefixed("code", "discount_codes.code_type"),
    )
    return headers.join(baskets, "order_id", "left").select(
        "order_id",
        "created_at",
        *alias_columns(
            traits=categorical_features,
            log_gross=F.log1p(F.greatest("gross_cents", F.lit(0)) / 100),
            log_lines=F.log1p(F.greatest("lines", F.lit(0))),
            has_code=F.when(F.size("discount_codes") > 0, 1.0).otherwise(0.0),
        ),
    )


def with_refund_label(orders: DataFrame, store_refunds: DataFrame) -> DataFrame:
    """Add the ``refunded`` label, which is true if the order has any refund."""
    refunded = store_refunds.groupBy("order_id").agg(F.lit(True).alias("refunded"))
    return orders.join(refunded, "order_id", "left").fillna(False, subset=["refunded"])


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labeled output of ``build_checkout_features``.

    If either class is missing from the training data, return a constant model that predicts the observed refund rate.
    """
    order_count, refunded_count = examples.agg(
        F.count("*"), F.count_if("refunded")
    ).first()
    if refunded_count in (0, order_count):
        rate = refunded_count / max(order_count, 1)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({rate}) AS risk FROM __THIS__"
                )
            ]
        )
    encoders = [
        HashingTF(
            inputCol="traits",
            outputCol="hashed_traits",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["hashed_traits", *_NUMERIC_FEATURES], outputCol="features"
        ),
    ]
    encoded = (
        PipelineModel(encoders)
        .transform(examples)
        .withColumn("label", F.col("refunded").cast("double"))
    )
    classifier = LogisticRegression(
        regParam=_PRIOR_STRENGTH / order_count, standardization=False, tol=1e-5
    )
    return PipelineModel([*encoders, classifier.fit(encoded)])


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``risk`` to ``build_checkout_features`` output, using a model from ``train`` or ``PipelineModel.load``."""
    scored = model.transform(orders)
    risk = (
        F.col("risk")
        if "risk" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*orders.columns, risk.alias("risk"))
