"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by the SKUs they have purchased, and all SKUs are ranked by buyer count within each
cluster. There are no pairwise customer or SKU comparisons, so the cost scales linearly with purchases.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.money import coalesce_zero
from orderloom.operators.joins import skew_join
from orderloom.operators.sequences import with_row_number
from orderloom.sources.scratch import materialize

# Feature hashing bounds the size of a customer's vector regardless of how many SKUs they have bought.
_NUM_SKU_FEATURES = 1 << 13
# Smoothing prior: add this many average customers to each cluster, so small clusters lean on global popularity.
_PRIOR_CUSTOMER_COUNT = 25
# Weight of a SKU that every customer has bought. Must be positive: cosine distance is undefined for zero vectors.
_MIN_WEIGHT = 0.01


def _cluster_customers(customers: DataFrame, groups: int, seed: int) -> DataFrame:
    """Add the cluster ID ``group`` using spherical k-means, with IDF weighting to emphasize rare SKUs."""
    vectors = HashingTF(
        inputCol="taste", outputCol="owns", numFeatures=_NUM_SKU_FEATURES, binary=True
    ).transform(customers)
    idf_weights = IDF(inputCol="owns").fit(vectors).idf + _MIN_WEIGHT
    features = ElementwiseProduct(
        inputCol="owns", outputCol="features", scalingVec=idf_weights
    ).transform(vectors)
    k_means = KMeans(
        k=groups, seed=seed, maxIter=10, distanceMeasure="cosine", predictionCol="group"
    )
    return k_means.fit(features).transform(features)


def _rank_skus_by_cluster(
    customer_skus: DataFrame, customers: DataFrame, groups: int
) -> DataFrame:
    """Rank all SKUs in each cluster as ``place``, by cluster buyer count smoothed with the overall buyer count."""
    buyer_counts = (
        skew_join(customer_skus, customers, "customer_id", "inner")
        .groupBy("sku", "group")
        .count()
    )
    counts_by_sku = buyer_counts.groupBy("sku").agg(
        *alias_columns(
            overall=F.sum("count"),
            by_group=F.map_from_entries(F.collect_list(F.struct("group", "count"))),
        )
    )
    prior = F.col("overall") * (_PRIOR_CUSTOMER_COUNT / customers.count())
    score = coalesce_zero(F.try_element_at("by_group", F.col("group"))) + prior
    cluster_ids = F.explode(F.lit(list(range(groups))))
    scored = counts_by_sku.withColumn("group", cluster_ids).select(
        "group", "sku", score.alias("score")
    )
    return with_row_number(scored, "group", [F.desc("score"), "sku"], "place").drop(
        "score"
    )


def recommend(
    purchases: DataFrame, count: int = 10, groups: int = 24, seed: int = 1
) -> DataFrame:
    """Return the top ``count`` SKUs that each ``customer_id`` has not bought, with a 1-based ``sku_rank``."""
    customer_skus = materialize(
        purchases.select("customer_id", "sku").dropna().distinct(), "owned-skus"
    )
    sku_hashes = F.sort_array(
        F.collect_set(F.pmod(F.hash("sku"), F.lit(_NUM_SKU_FEATURES)))
    )
    customers = materialize(
        customer_skus.groupBy("customer_id").agg(
            *alias_columns(skus=F.count("*"), taste=sku_hashes)
        ),
        "tastes",
    )
    if customers.isEmpty():
        return customer_skus.select("customer_id", F.lit(1).alias("sku_rank"), "sku")
    customers = _cluster_customers(customers, groups, seed).select(
        "customer_id", "skus", "group"
    )

    # For a customer who has bought n SKUs, only the top n + count ranks need to be considered.
    candidate_ranks = F.explode(
        F.sequence(F.lit(1), (F.col("skus") + count).cast("int"))
    )
    rankings = materialize(
        _rank_skus_by_cluster(customer_skus, customers, groups), "charts"
    )
    sku_rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return (
        skew_join(
            customers.withColumn("place", candidate_ranks),
            rankings,
            ["group", "place"],
            "inner",
        )
        .join(customer_skus, ["customer_id", "sku"], "left_anti")
        .select("customer_id", sku_rank.alias("sku_rank"), "sku")
        .filter(F.col("sku_rank") <= count)
    )
