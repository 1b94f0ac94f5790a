"""Peer groups of providers with a similar mix of services."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from claimloom.functions.columns import fill_null
from claimloom.operators.sizing import broadcast_if_small
from claimloom.sources.storage import materialize_with_metrics
from claimloom.sources.tables import read_tables


def cluster_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into peer groups by their mix of service categories."""
    return assign_peer_groups(
        *read_tables(spark, data_dir, "claim_lines", "procedure_groups")
    )


def assign_peer_groups(
    lines: DataFrame,
    procedure_groups: DataFrame,
    num_clusters: int = 8,
    min_lines: int = 20,
) -> DataFrame:
    """Return each provider's k-means `peer_group` and its `distance` from the cluster centroid."""
    profiles, metrics = materialize_with_metrics(
        _compute_category_shares(lines, procedure_groups, min_lines),
        providers=count("*"),
    )
    if metrics["providers"]:
        kmeans = KMeans(
            k=num_clusters, seed=1, featuresCol="profile", predictionCol="peer_group"
        )
        clustered = kmeans.fit(profiles).transform(profiles)
    else:
        clustered = profiles.withColumn("peer_group", lit(0))

    centroids = clustered.groupBy("peer_group").agg(
        Summarizer.mean(col("profile")).alias("centre")
    )
    profile, centroid = (vector_to_array(col(name)) for name in ("profile", "centre"))
    deltas = zip_with(profile, centroid, lambda share, mean: share - mean)
    distance = sqrt(aggregate(deltas, lit(0.0), lambda acc, x: acc + x * x))
    # Safe to broadcast: one centroid per peer group.
    return clustered.join(broadcast(centroids), "peer_group").select(
        "providerid", "line_count", "peer_group", distance.alias("distance")
    )


def _compute_category_shares(
    lines: DataFrame, procedure_groups: DataFrame, min_lines: int
) -> DataFrame:
    lookup = procedure_groups.select(
        "hcpcs", col("finalgroupcategory").alias("category")
    )
    shares = transform(
        "categories",
        lambda category: fill_null(try_element_at("counts", category), 0)
        / col("line_count"),
    )
    return (
        lines.dropna(subset="providerid")
        .join(broadcast_if_small(lookup), "hcpcs")
        .groupBy("providerid", "category")
        .count()
        .groupBy("providerid")
        .agg(
            F.sum("count").alias("line_count"),
            map_from_entries(collect_list(struct("category", "count"))).alias("counts"),
        )
        .filter(col("line_count") >= min_lines)
        .withColumn(
            "categories", lookup.agg(sort_array(collect_set("category"))).scalar()
        )
        .select("providerid", "line_count", array_to_vector(shares).alias("profile"))
    )
