"""Detection of duplicate services and near-duplicate claims."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from claimloom.domain import CLAIM_KEY, LINE_KEY
from claimloom.functions.lines import has_valid_member
from claimloom.operators.ordered import min_of, row_count, sum_of, with_preceding
from claimloom.operators.rollup import first_line_struct
from claimloom.operators.similarity import (
    jaccard_similarity,
    min_required_overlap,
    meets_jaccard_threshold,
)
from claimloom.operators.skew import join_summary, many_to_many_join, skew_join
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table

_DUPLICATE_SERVICE_KEY = (
    "member_id",
    "providerid",
    "fromdate",
    "hcpcs",
    "modifier",
    "modifier2",
    "units",
    "paid",
)
_MEMBER_PROVIDER_KEY = ("member_id", "providerid")
_CLAIM_PATTERN_KEY = (*_MEMBER_PROVIDER_KEY, "day", "procedures")
_LARGE_UNIT_THRESHOLD = 64
_MAX_RANKED_PROCEDURES = 200


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were billed more than once."""
    return detect_duplicate_services(read_table(spark, data_dir, "claim_lines"))


def detect_duplicate_services(lines: DataFrame) -> DataFrame:
    """Return duplicate paid lines, each linked to the earliest received line as its original."""
    order_cols = ["received_at", LINE_KEY]
    paid_lines = (
        lines.filter(has_valid_member() & (col("paid") > 0))
        .dropna(subset=["providerid", "fromdate", "hcpcs"])
        .select(*_DUPLICATE_SERVICE_KEY, *order_cols, "claimid")
    )
    running_aggs = {
        "copy_no": row_count(),
        "original": min_of(struct(*order_cols, "claimid")),
    }
    duplicates = with_preceding(
        paid_lines, _DUPLICATE_SERVICE_KEY, order_cols, running_aggs
    ).filter(col("copy_no") > 0)
    return duplicates.select(
        LINE_KEY,
        col("original")[LINE_KEY].alias("original_line"),
        col("copy_no").cast("int"),
        col("claimid").eqNullSafe(col("original.claimid")).alias("same_claim"),
        "paid",
    )


def near_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that repeat most procedures of an earlier claim within a few days."""
    return detect_near_duplicate_claims(read_table(spark, data_dir, "claim_lines"))


def detect_near_duplicate_claims(
    lines: DataFrame, min_similarity: Fraction = Fraction(7, 10), max_days: int = 3
) -> DataFrame:
    """Return claims similar to earlier ones for the same member and provider, with the best match.

    Claims are compared as *units*: either a single claim, or a large group of claims with the same
    member, provider, day and procedures. Each pair of units is generated once and aggregated
    map-side. A pair is retained only if the two units' claims interleave in line key order, which
    requires a large unit. Earlier matches for those claims are then counted with a running total.
    """
    candidates = materialize(
        _filter_claims_close_in_time(
            materialize(_build_comparable_claims(lines)), max_days
        )
    )
    claims = materialize(_assign_comparison_units(candidates))
    units = claims.groupBy("unit").agg(
        count("*").alias("claims"),
        F.max(LINE_KEY).alias("last"),
        min_by(struct("claimid", *_CLAIM_PATTERN_KEY), LINE_KEY).alias("first"),
    )
    units = materialize(units.select("unit", "claims", "last", "first.*"))
    interleaved_unit = when(col("other.last") > col("unit"), col("other.unit"))
    unit_matches = materialize(
        _find_similar_units(units, min_similarity, max_days)
        .groupBy("unit", interleaved_unit.alias("like"))
        .agg(
            F.sum("other.claims").alias("count"), F.max("closeness").alias("closeness")
        )
        .union(
            units.select(
                "unit", "unit", "claims", _match_sort_key(lit(1.0), struct("*"))
            )
        )
    )
    claim_matches = materialize(
        skew_join(claims.select("unit", *CLAIM_KEY, LINE_KEY), unit_matches, ["unit"])
    )
    running_aggs = {"count": sum_of((col("unit") == col("like")).cast("long"))}
    interleaved_counts = with_preceding(
        claim_matches.dropna(subset="like"), ["like"], [LINE_KEY], running_aggs
    )
    return (
        interleaved_counts.unionByName(claim_matches.filter(isnull("like")))
        .filter(col("count") > 0)
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max("closeness").alias("closest"), F.sum("count").alias("candidate_count")
        )
        .select(
            *CLAIM_KEY,
            "closest.earlier_claimid",
            "closest.similarity",
            "candidate_count"
        )
    )


def _build_comparable_claims(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(has_valid_member() & isnotnull("claimid"))
        .groupBy(*CLAIM_KEY)
        .agg(
            first_line_struct("providerid").alias("first"),
            unix_date(F.min("fromdate")).alias("day"),
            sort_array(collect_set("hcpcs")).alias("procedures"),
        )
        .select(*CLAIM_KEY, "first.*", "day", "procedures")
        .filter(
            isnotnull("providerid") & isnotnull("day") & (array_size("procedures") > 0)
        )
    )


def _filter_claims_close_in_time(claims: DataFrame, max_days: int) -> DataFrame:
    """Keep claims with another claim for the same member and provider within `max_days`.

    Uses daily claim counts to find the few that qualify.
    """
    date_window = (
        Window.partitionBy(*_MEMBER_PROVIDER_KEY)
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )
    candidate_days = (
        claims.groupBy(*_MEMBER_PROVIDER_KEY, "day")
        .count()
        .withColumn("nearby", F.sum("count").over(date_window))
        .filter(col("nearby") > 1)
    )
    return skew_join(
        claims, candidate_days, [*_MEMBER_PROVIDER_KEY, "day"], "left_semi"
    )


def _assign_comparison_units(claims: DataFrame) -> DataFrame:
    """Add a `unit` column that identifies each claim's comparison unit by its lowest line key."""
    large_units = (
        claims.groupBy(*_CLAIM_PATTERN_KEY)
        .agg(F.min(LINE_KEY).alias("unit"), count("*").alias("claims"))
        .filter(col("claims") >= _LARGE_UNIT_THRESHOLD)
    )
    joined = join_summary(
        claims, large_units.drop("claims"), _CLAIM_PATTERN_KEY, "left"
    )
    return joined.withColumn("unit", coalesce("unit", LINE_KEY))


def _match_sort_key(similarity: Column, unit: Column) -> Column:
    """Build a sort key whose maximum is the most similar unit, with ties going to the earliest."""
    return struct(
        similarity.alias("similarity"),
        bitwise_not(unit["unit"]).alias("age"),
        unit["claimid"].alias("earlier_claimid"),
    )


def _find_similar_units(
    units: DataFrame, threshold: Fraction, max_days: int
) -> DataFrame:
    """Pair each `unit` once with every similar `other` unit that starts before its last claim.

    Similar sets must share one of their rarest procedures (prefix filtering), so units are matched
    only on their first shared prefix code, and only within neighbouring date buckets.
    """
    prefix_entries = materialize(_build_prefix_index(units, threshold))

    def date_bucket(offset: int) -> Column:
        return floor((col("day") + offset) / (2 * max_days + 1))

    join_keys = [*_MEMBER_PROVIDER_KEY, "code", "stretch"]
    probes = prefix_entries.withColumn(
        "stretch", explode(sequence(date_bucket(-max_days), date_bucket(max_days)))
    )
    other = struct("unit", "claims", "last", "claimid", "day", "procedures").alias(
        "other"
    )
    index = prefix_entries.withColumn("stretch", date_bucket(0)).select(
        *join_keys, other
    )
    overlap = array_size(array_intersect("procedures", "other.procedures"))
    size = array_size("procedures")
    other_size = array_size("other.procedures")
    return (
        many_to_many_join(probes, index, join_keys)
        .filter((col("other.unit") != col("unit")) & (col("other.unit") < col("last")))
        .filter(F.abs(col("day") - col("other.day")) <= max_days)
        .filter(
            meets_jaccard_threshold(
                least(size, other_size), size, other_size, threshold
            )
        )
        .filter(~arrays_overlap("rarer", "other.procedures"))
        .filter(meets_jaccard_threshold(overlap, size, other_size, threshold))
        .withColumn(
            "closeness",
            _match_sort_key(
                jaccard_similarity(overlap, size, other_size), col("other")
            ),
        )
    )


def _build_prefix_index(units: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each unit by its rarest procedures, with one row per prefix `code`.

    The prefix is long enough that any similar unit must share one of its codes. Any fixed ordering
    of procedures finds all similar units, so only the most frequent codes, which would produce many
    false candidates, are ranked. All other codes sort before them.
    """
    code_counts = (
        units.select(explode("procedures").alias("code")).groupBy("code").count()
    )
    top_codes = code_counts.orderBy(desc("count"), "code").limit(_MAX_RANKED_PROCEDURES)
    ranking = top_codes.agg(sort_array(collect_list(struct("count", "code")))["code"])

    def rank_code(code: Column) -> Column:
        return struct(array_position("ranking", code).alias("rank"), code.alias("code"))

    size = array_size("procedures")
    rarest_first = sort_array(transform("procedures", rank_code))["code"]
    prefix = F.slice(
        rarest_first, 1, (size - min_required_overlap(size, threshold) + 1).cast("int")
    )
    with_ranking = units.withColumn("ranking", ranking.scalar())
    with_prefix = with_ranking.select(*units.columns, prefix.alias("rarer"))
    prefix_entries = with_prefix.select("*", posexplode("rarer").alias("place", "code"))
    return prefix_entries.withColumn("rarer", F.slice("rarer", 1, col("place"))).drop(
        "place"
    )
