"""Resolve claim replacement chains and find superseded claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, every, isnotnull, lit, max_by, struct

from claimloom.domain import CLAIM_KEY
from claimloom.operators.graphs import connected_components, find_roots
from claimloom.operators.ordered import get_latest_per_key
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table

_NOTICE_ORDER = ("noticed_at", "notice_id")


def resolve_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace replacement notices back to each original claim and flag the final versions."""
    return build_replacement_chains(read_table(spark, data_dir, "claim_replacements"))


def build_replacement_chains(notices: DataFrame) -> DataFrame:
    """Return each claim in a chain with its original claim and depth; both are null in a cycle."""
    edges = _get_latest_notices(notices).select(*CLAIM_KEY, "prior_claimid")
    replacements = edges.withColumn("is_final", lit(True))
    replaced = edges.select("member_id", "prior_claimid", lit(None), lit(False))
    claims = (
        replacements.union(replaced)
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max("prior_claimid").alias("prior"),
            bool_and("is_final").alias("is_final"),
        )
    )
    chains = find_roots(claims, ["member_id"], "claimid", "prior")
    return chains.select(
        *CLAIM_KEY, col("root").alias("original_claimid"), "depth", "is_final"
    )


def find_superseded_claims(notices: DataFrame) -> DataFrame:
    """Return the claims replaced by another claim, ignoring self-referencing notices.

    In a cycle with no replacement from outside it, every claim would be superseded, so the claim
    with the latest notice is treated as current.
    """
    latest_notices = materialize(
        _get_latest_notices(notices.filter("claimid != prior_claimid"))
    )
    claim = struct(*CLAIM_KEY).alias("node")
    prior = struct("member_id", col("prior_claimid").alias("claimid")).alias("prior")
    edges = latest_notices.select(claim, prior, struct(*_NOTICE_ORDER).alias("noticed"))
    replaced = edges.select(
        col("prior").alias("node"), lit(True).alias("replaced")
    ).distinct()
    latest_per_cycle = (
        edges.join(connected_components(edges.drop("noticed")), "node")
        .join(replaced, "node", "left")
        .groupBy("component")
        .agg(
            max_by("node", "noticed").alias("node"),
            every(isnotnull("replaced")).alias("closed"),
        )
        .filter("closed")
    )
    return replaced.join(latest_per_cycle, "node", "left_anti").select("node.*")


def _get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest notice per claim, ignoring those with a null claim key or prior claim."""
    return get_latest_per_key(
        notices.dropna(subset=[*CLAIM_KEY, "prior_claimid"]), CLAIM_KEY, _NOTICE_ORDER
    )
