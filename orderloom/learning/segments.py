"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import date_of
from orderloom.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "gross_cents")


def build_rfm_profiles(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the ``RFM_COLUMNS`` per customer. Recency is relative to the latest order across all customers."""
    orders = headers.filter(F.col("customer_id").isNotNull())
    latest_order_date = orders.agg(F.max(date_of("created_at"))).scalar()
    order_values = lines.groupBy("order_id").agg(
        F.sum("line_price_cents").alias("gross_cents")
    )
    return (
        orders.join(order_values, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                last_day=F.max(date_of("created_at")),
                order_count=F.count("*"),
                gross_cents=F.greatest(F.sum("gross_cents"), F.lit(0)),
            )
        )
        .withColumn("recency_days", F.datediff(latest_order_date, "last_day"))
        .select("customer_id", *RFM_COLUMNS)
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardized RFM columns.

    The log transform prevents a few very large accounts from each forming their own cluster.
    """
    profiles = materialize(profiles, "profiles")
    # K-means fails if k exceeds the number of distinct points.
    num_segments = profiles.select(*RFM_COLUMNS).distinct().limit(num_segments).count()
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    log_cols = [F.log1p(name) for name in RFM_COLUMNS]
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    z_scores = [
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_cols, means, stddevs, strict=True)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=50,
        tol=1e-2,
        predictionCol="segment",
    )
    return k_means.fit(features).transform(features).drop("features")
