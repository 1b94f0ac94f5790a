"""Checks for lookup table integrity and for codes that the lookups or grouper do not recognize."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    translate,
    trim,
    when,
)

from claimloom.domain import (
    CODE_COLUMNS,
    CODE_LIST_COLUMNS,
    NO_PROCEDURE,
    NOT_PROCESSED,
    UNASSIGNED_GROUP,
)
from claimloom.functions.columns import money_sum, fill_null, safe_divide
from claimloom.operators.describe import Lookups
from claimloom.operators.listings import deduplicate_responses, read_grouped_lines
from claimloom.operators.sizing import broadcast_if_small
from claimloom.operators.unpack import explode_lists
from claimloom.sources.lookups import read_lookup_tables
from claimloom.sources.tables import read_table

_TYPE = "finalgrouptype"
_CATEGORY = "finalgroupcategory"


def check_lookup_references(lookups: Lookups) -> DataFrame:
    """Return all rows of the three lookup tables with a `linked` referential integrity flag.

    A group is linked if its type and category exist. A type or category is linked if a group uses it.
    """
    groups, types, categories = lookups
    flagged_groups = _flag_lookup_matches(groups, types, "has_type", _TYPE)
    flagged_groups = _flag_lookup_matches(
        flagged_groups, categories, "has_category", _CATEGORY
    )
    report = flagged_groups.select(
        lit("group_codes").alias("lookup_name"),
        col("finalgroup").alias("code"),
        col("group_description").alias("description"),
        _TYPE,
        _CATEGORY,
        "service_line",
        (col("has_type") & col("has_category")).alias("linked"),
    )
    for name, lookup, code_column, description_column in (
        ("group_types", types, _TYPE, "type_description"),
        ("group_categories", categories, _CATEGORY, "category_description"),
    ):
        lookup_report = _flag_lookup_matches(
            lookup, groups, "linked", code_column
        ).select(
            lit(name).alias("lookup_name"),
            col(code_column).alias("code"),
            col(description_column).alias("description"),
            "linked",
        )
        report = report.unionByName(lookup_report, allowMissingColumns=True)
    return report


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (group, type, category) triples in responses that are missing from the lookup tables."""
    responses = read_table(spark, data_dir, "grouped_claims")
    return find_codes_missing_from_lookups(
        responses, read_lookup_tables(spark, data_dir)
    )


def find_codes_missing_from_lookups(
    responses: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return unmatched code triples with lookup match flags, occurrence counts and first-seen time."""
    triples = (
        explode_lists(
            deduplicate_responses(responses),
            CODE_LIST_COLUMNS,
            ["result_id", "grouped_at"],
        )
        .fillna(NOT_PROCESSED, CODE_COLUMNS)
        .groupBy(*CODE_COLUMNS)
        .agg(
            count("*").alias("item_count"),
            count_distinct("result_id").alias("answer_count"),
            F.min("grouped_at").alias("first_seen"),
        )
    )
    checks = {
        "triple_known": (lookups.group_codes, CODE_COLUMNS),
        "group_known": (lookups.group_codes, ["finalgroup"]),
        "type_known": (lookups.group_types, [_TYPE]),
        "category_known": (lookups.group_categories, [_CATEGORY]),
    }
    for flag_column, (lookup, join_keys) in checks.items():
        triples = _flag_lookup_matches(triples, lookup, flag_column, *join_keys)
    unmatched = triples.filter(~least(*checks))
    return unmatched.select(
        *CODE_COLUMNS, *checks, "item_count", "answer_count", "first_seen"
    )


def _flag_lookup_matches(
    df: DataFrame, lookup: DataFrame, flag_column: str, *join_keys: str
) -> DataFrame:
    lookup_keys = lookup.select(*join_keys, lit(True).alias(flag_column)).distinct()
    return df.join(broadcast_if_small(lookup_keys), list(join_keys), "left").fillna(
        False, [flag_column]
    )


def unassigned_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the procedures that the grouper leaves unassigned and their paid amounts."""
    rules = read_table(spark, data_dir, "procedure_groups")
    return count_unassigned_by_procedure(read_grouped_lines(spark, data_dir), rules)


def count_unassigned_by_procedure(
    grouped_lines: DataFrame, procedure_groups: DataFrame
) -> DataFrame:
    """Count unassigned lines per procedure and suggest a group based on the normalized code."""
    is_unassigned = col("finalgroup") == UNASSIGNED_GROUP
    procedures = (
        grouped_lines.filter(col("finalgroup") != NOT_PROCESSED)
        .groupBy(fill_null("hcpcs", NO_PROCEDURE).alias("hcpcs"))
        .agg(
            count_if(is_unassigned).alias("unassigned_lines"),
            money_sum(when(is_unassigned, col("paid"))).alias("unassigned_paid"),
            count_distinct(when(is_unassigned, col("providerid"))).alias(
                "provider_count"
            ),
            safe_divide(count_if(is_unassigned), count("*")).alias("unassigned_share"),
        )
        .filter(col("unassigned_lines") > 0)
    )
    normalized_code = translate(
        trim("hcpcs"), string.ascii_lowercase, string.ascii_uppercase
    )
    rules = procedure_groups.select(
        col("hcpcs").alias("cleaned"), col("finalgroup").alias("suggested_group")
    )
    suggestions = procedures.join(
        broadcast_if_small(rules), normalized_code == col("cleaned"), "left"
    )
    return suggestions.drop("cleaned")
