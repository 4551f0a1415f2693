"""K-means segmentation of accounts by their spending mix."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.functions.money import safe_divide, total
from ledgermill.keys import ACCOUNT_KEY, GLOBAL_KEY
from ledgermill.relational import alias_columns, record, skew_safe_join, top_n_per_group
from ledgermill.sources.scratch import Scratch

# Squared shares sum exactly in this decimal type, so equal sums cancel without rounding error.
_SQUARED_SHARE_TYPE = "decimal(28,26)"


class Segmentation(NamedTuple):
    """Each account's segment and centroid distance, and each segment's size and mean shares."""

    accounts: DataFrame
    segments: DataFrame


def segment_accounts(
    ledger: DataFrame,
    scratch: Scratch,
    max_segments: int = 5,
    starts: int = 4,
    dimensions: int = 1 << 16,
) -> Segmentation:
    """Cluster the accounts that have any spending into at most ``max_segments`` segments.

    An account's profile is each category's share of its positive debits, stored as one row per
    category. K-means runs on sparse vectors from ``starts`` seeded initializations, and the
    lowest-cost model is kept. If there are more categories than ``dimensions``, those with the
    least spending are feature-hashed for clustering only; means and distances always use the
    unhashed profiles.
    """
    shares = scratch.stage(_compute_category_shares(ledger.where("debit > 0")))
    features = scratch.stage(_build_feature_vectors(shares, dimensions))
    assignments = scratch.stage(
        _cluster(features, max_segments, starts).select(*ACCOUNT_KEY, "segment_no")
    )

    # There are at most ``max_segments`` segments, so per-segment aggregates are safe to broadcast.
    sizes = F.broadcast(
        assignments.groupBy("segment_no").agg(F.count("*").alias("account_count"))
    )
    assigned_shares = shares.join(assignments, list(ACCOUNT_KEY))
    centroid_key = ["segment_no", "category"]
    mean_share = (F.sum("share") / F.col("account_count")).alias("mean_share")
    centroids = scratch.stage(
        assigned_shares.join(sizes, centroid_key[0])
        .groupBy(*centroid_key, "account_count")
        .agg(mean_share)
    )

    squared_mean = F.pow("mean_share", 2).cast(_SQUARED_SHARE_TYPE)
    squared_norms = F.broadcast(
        centroids.groupBy("segment_no").agg(F.sum(squared_mean).alias("norm"))
    )
    distance_terms = alias_columns(
        own=F.sum(F.expr("pow(share - mean_share, 2)")), covered=F.sum(squared_mean)
    )
    accounts = (
        skew_safe_join(assigned_shares, centroids, centroid_key)
        .groupBy(*ACCOUNT_KEY, "total_spent", "segment_no")
        .agg(*distance_terms)
        .join(squared_norms, "segment_no")
        .withColumn("centre_distance", F.expr("sqrt(own + (norm - covered))"))
    )
    columns = (*ACCOUNT_KEY, "total_spent", "segment_no", "centre_distance")
    return Segmentation(accounts.select(*columns), centroids)


def _compute_category_shares(debits: DataFrame) -> DataFrame:
    category_spend = debits.groupBy(*ACCOUNT_KEY, "category").agg(
        F.sum("debit").alias("spent")
    )
    totals = category_spend.groupBy(*ACCOUNT_KEY).agg(
        total("spent").alias("total_spent")
    )
    # Whole cents are exact as doubles, so equal fractions give identical profiles.
    share = safe_divide(F.col("spent") * 100, F.col("total_spent") * 100)
    return category_spend.join(totals, list(ACCOUNT_KEY)).withColumn("share", share)


def _build_feature_vectors(shares: DataFrame, dimensions: int) -> DataFrame:
    weights = shares.groupBy("category").agg(F.sum("spent").alias("weight"))
    num_features = max(1, min(weights.count(), dimensions))
    ranks = top_n_per_group(
        weights, GLOBAL_KEY, [F.desc("weight"), "category"], num_features
    )
    feature_index = F.coalesce(
        F.col("rank_no") - 1, F.pmod(F.hash("category"), num_features)
    ).alias("place")
    entries = F.sort_array(F.collect_list(F.struct("place", "share"))).alias("entries")
    profiles = (
        skew_safe_join(shares, ranks, ["category"], "left")
        .groupBy(*ACCOUNT_KEY, feature_index)
        .agg(F.sum("share").alias("share"))
        .groupBy(*ACCOUNT_KEY)
        .agg(entries)
    )
    # A JSON round trip is the only way to build a sparse vector without a Python worker.
    indices = F.col("entries.place")
    values = F.col("entries.share")
    sparse_vector = record(type=0, size=num_features, indices=indices, values=values)
    wrapper_struct = F.from_json(
        F.to_json(record(own=sparse_vector)), StructType().add("own", VectorUDT())
    )
    return profiles.select(*ACCOUNT_KEY, wrapper_struct["own"].alias("features"))


def _cluster(features: DataFrame, max_segments: int, starts: int) -> DataFrame:
    if features.isEmpty():
        return features.withColumn("segment_no", F.lit(0))

    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=max_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment_no"
        )
        return k_means.fit(features)

    with ThreadPoolExecutor(starts) as pool:
        best_model = min(
            pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(features)
