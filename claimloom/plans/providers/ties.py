"""Provider relationships based on shared physicians or patients."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from claimloom.functions.columns import money_sum
from claimloom.functions.lines import has_valid_member
from claimloom.operators.graphs import connected_components
from claimloom.operators.similarity import find_similar_sets
from claimloom.operators.skew import skew_join
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine providers that share operating physicians into networks."""
    return build_physician_networks(read_table(spark, data_dir, "claim_lines"))


def build_physician_networks(lines: DataFrame) -> DataFrame:
    """Return each provider with its network's ID (the minimum provider ID), size and total paid.

    Providers that share a physician are linked to the one with the minimum ID rather than pairwise.
    This yields the same connected components with one edge per provider and physician.
    """
    physician_totals = materialize(
        lines.dropna(subset="providerid")
        .groupBy("providerid", "operating_id")
        .agg(money_sum("paid").alias("paid"))
    )
    affiliations = physician_totals.filter(col("operating_id") != "")
    hubs = affiliations.groupBy("operating_id").agg(F.min("providerid").alias("hub"))
    edges = skew_join(affiliations, hubs, ["operating_id"]).select("providerid", "hub")
    components = connected_components(edges).withColumnRenamed("node", "providerid")
    providers = materialize(
        physician_totals.groupBy("providerid")
        .agg(money_sum("paid").alias("paid"))
        .join(components, "providerid", "left")
        .withColumn("network_id", coalesce("component", "providerid"))
    )
    networks = providers.groupBy("network_id").agg(
        count("*").alias("network_size"), money_sum("paid").alias("network_paid")
    )
    return skew_join(providers, networks, ["network_id"]).select(
        "providerid", *networks.columns
    )


def providers_sharing_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of providers with high patient overlap."""
    return find_shared_patient_pairs(read_table(spark, data_dir, "claim_lines"))


def find_shared_patient_pairs(
    lines: DataFrame, min_similarity: Fraction = Fraction(1, 4), min_patients: int = 3
) -> DataFrame:
    """Return provider pairs whose patient sets have a Jaccard similarity of at least `min_similarity`."""
    valid_lines = lines.filter(has_valid_member() & isnotnull("providerid"))
    pairs = find_similar_sets(
        valid_lines.select("providerid", "member_id"), min_similarity, min_patients
    )
    return pairs.toDF("provider_a", "provider_b", "shared_patients", "similarity")
