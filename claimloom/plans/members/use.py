"""Yearly member utilization and spend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    make_date,
    when,
    xxhash64,
    year,
)

from claimloom.functions.columns import money_sum, safe_divide, integer_divide
from claimloom.functions.dates import age_in_years
from claimloom.functions.lines import has_valid_member
from claimloom.functions.lists import items
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import read_grouped_lines
from claimloom.operators.ordered import sum_of, with_preceding_in_slices
from claimloom.operators.skew import skew_join
from claimloom.sources.storage import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    write_table,
)
from claimloom.sources.tables import read_table, read_tables

# Age bands keyed by minimum age, and the group types that get their own member profile column.
_AGE_BANDS = {0: "0-17", 18: "18-44", 45: "45-64", 65: "65+"}
_PROFILED_TYPES = ("1", "2", "3", "4", "5", "6", "7")

# 2**14 registers per sketch give a typical relative error below one percent.
_HLL_LG_CONFIG_K = 14


def use_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly utilization and cost for each service line, by age band and sex."""
    members, group_codes = read_tables(spark, data_dir, "members", "group_codes")
    return compute_utilization_rates(
        read_grouped_lines(spark, data_dir), members, group_codes
    )


def compute_utilization_rates(
    grouped_lines: DataFrame, members: DataFrame, group_codes: DataFrame
) -> DataFrame:
    """Compute user counts, lines per 1,000 members and paid amounts. Ages are as of year end."""
    gender = col("gender")
    sex = when(gender.isin("F", "M"), gender).otherwise("U").alias("sex")
    demographics = members.select("member_id", sex, "dob").distinct()
    cohort_cols = ["service_year", "age_band", "sex"]
    # Pre-aggregate by member so that a placeholder member ID does not skew the join.
    utilization, metrics = materialize_with_metrics(
        with_group_attributes(
            grouped_lines.dropna(subset="fromdate"), group_codes, "service_line"
        )
        .groupBy("member_id", year("fromdate").alias("service_year"), "service_line")
        .agg(count("*").alias("lines"), money_sum("paid").alias("paid"))
        .join(demographics, "member_id")
        .withColumn("age_band", _age_band())
        .groupBy(*cohort_cols, "service_line")
        .agg(
            count("*").alias("user_count"),
            F.sum("lines").alias("lines"),
            money_sum("paid").alias("paid"),
        ),
        years=collect_set("service_year"),
    )
    population = (
        demographics.groupBy("sex", "dob")
        .count()
        .withColumn(
            "service_year", explode(lit(list(metrics["years"])).cast("array<int>"))
        )
        .withColumn("age_band", _age_band())
        .groupBy(*cohort_cols)
        .agg(F.sum("count").alias("member_count"))
    )
    rate = safe_divide(1000 * col("lines"), "member_count").alias("lines_per_1000")
    return utilization.join(population, cohort_cols).select(
        *cohort_cols, "service_line", "member_count", "user_count", rate, "paid"
    )


def _age_band() -> Column:
    age = age_in_years(make_date("service_year", lit(12), lit(31)), "dob")
    bands = [
        when(age >= min_age, band) for min_age, band in reversed(_AGE_BANDS.items())
    ]
    return coalesce(*bands, lit("unknown"))


def member_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per member and year, with spend by group type."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return build_yearly_profiles(read_grouped_lines(spark, data_dir), group_codes)


def build_yearly_profiles(
    grouped_lines: DataFrame, group_codes: DataFrame
) -> DataFrame:
    """Aggregate service days, distinct providers and paid amounts per member and year.

    The paid amounts by group type sum to `paid_total`.
    """
    lines = grouped_lines.filter(has_valid_member() & isnotnull("fromdate"))
    group_type = col("finalgrouptype")
    type_filters = {f"paid_type_{code}": group_type == code for code in _PROFILED_TYPES}
    type_filters["paid_other"] = ~group_type.isin(*_PROFILED_TYPES)
    return (
        with_group_attributes(lines, group_codes, "finalgrouptype")
        .groupBy("member_id", year("fromdate").alias("service_year"))
        .agg(
            array_size(collect_set("fromdate")).cast("long").alias("service_days"),
            count_distinct("providerid").alias("provider_count"),
            *(
                money_sum(when(condition, col("paid"))).alias(name)
                for name, condition in type_filters.items()
            ),
            money_sum("paid").alias("paid_total"),
        )
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members by yearly spend and report the share attributable to the highest-cost members."""
    return rank_members_by_spend(read_table(spark, data_dir, "claim_lines"))


def rank_members_by_spend(lines: DataFrame) -> DataFrame:
    """Compute each member's yearly spend rank, top percentile and cumulative share of spend.

    Each year contains a large fraction of all members, so it is ranked in slices instead of in a
    single window partition.
    """
    spend = materialize(
        lines.filter(has_valid_member() & isnotnull("fromdate"))
        .groupBy(year("fromdate").alias("service_year"), "member_id")
        .agg(money_sum("paid").alias("paid"))
        .filter(col("paid") > 0)
    )
    tie_keys = ["service_year", "paid"]
    tie_groups = spend.groupBy(*tie_keys).agg(
        count("*").alias("members"), F.sum("paid").alias("tie_paid")
    )
    running_aggs = {
        "members_above": sum_of("members"),
        "paid_above": sum_of("tie_paid"),
    }
    running_totals = with_preceding_in_slices(
        tie_groups, ["service_year"], [desc("paid")], running_aggs
    )
    # One row per year, so small enough to broadcast.
    yearly_totals = broadcast(
        spend.groupBy("service_year").agg(
            count("*").alias("year_members"), F.sum("paid").alias("year_paid")
        )
    )
    rank = col("members_above") + 1
    member_count = col("year_members")
    ranks = running_totals.join(yearly_totals, "service_year").select(
        *tie_keys,
        rank.alias("place"),
        integer_divide(100 * rank + member_count - 1, member_count)
        .cast("int")
        .alias("top_percent"),
        safe_divide(col("paid_above") + col("tie_paid"), "year_paid").alias(
            "cumulative_share"
        ),
    )
    return skew_join(spend, ranks, tie_keys).select(
        *spend.columns, *ranks.drop(*tie_keys).columns
    )


def approx_members_per_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per group, by year and overall, from stored sketches."""
    folder = resolve_output_folder(spark, output_dir, "approx_members_per_group")
    sketches = build_patient_sketches(read_table(spark, data_dir, "grouped_claims"))
    return estimate_patients(
        write_table(sketches, f"{folder}/patient_sketches.parquet")
    )


def build_patient_sketches(responses: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient IDs for each group and year."""
    # Hash the ID first, because the sketch would skip empty strings.
    patient_hash = xxhash64("patientid")
    return (
        responses.dropna(subset=["patientid", "admitdate"])
        .withColumn("finalgroup", explode(items("itemfinalgroup")))
        .filter(col("finalgroup") != "")
        .groupBy("finalgroup", year("admitdate").alias("service_year"))
        .agg(hll_sketch_agg(patient_hash, _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per group and year. A null year covers all years in `sketches`."""
    group_cols = ["finalgroup", "service_year"]
    return sketches.groupingSets([group_cols, ["finalgroup"]], *group_cols).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("member_estimate")
    )
