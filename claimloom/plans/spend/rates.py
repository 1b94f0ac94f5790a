"""Group-based payment analysis: budget-neutral base rates and procedure costs by site of service."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
    year,
)

from claimloom.domain import LINE_KEY
from claimloom.functions.columns import money_sum, safe_divide
from claimloom.functions.lines import (
    has_valid_member,
    is_outpatient,
    is_processed,
    is_professional,
)
from claimloom.functions.parsing import WEIGHT_TYPE, try_parse
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import read_grouped_lines, with_latest_listing
from claimloom.operators.ordered import sum_of, with_preceding
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table, read_tables

_PROCEDURE_TYPE = "2"


def budget_neutral_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the yearly base rate at which weight-based facility payments equal total allowed."""
    return compute_budget_neutral_rates(
        *read_tables(spark, data_dir, "claim_lines", "grouped_claims")
    )


def compute_budget_neutral_rates(
    lines: DataFrame, grouped_claims: DataFrame, corridor_percent: int = 10
) -> DataFrame:
    """Compute each provider's yearly payment at the budget-neutral `base_rate`.

    The payment is total weight times the base rate, clamped to a corridor around the provider's
    allowed amount. The base rate is the lowest at which a year's payments sum to its total allowed.
    """
    outpatient_lines = lines.filter(is_outpatient() & (col("allowed") > 0))
    item_fields = {"weight": "itemadjustedgroupweight"}
    providers = materialize(
        with_latest_listing(
            outpatient_lines, grouped_claims, item_fields, ["claimprocessedflag"]
        )
        .filter(is_processed())
        .withColumns(
            {
                "weight": try_parse("weight", WEIGHT_TYPE),
                "service_year": year("fromdate"),
            }
        )
        .dropna(subset=["service_year", "providerid", "weight"])
        .groupBy("service_year", "providerid")
        .agg(
            count("*").alias("line_count"),
            money_sum("allowed").alias("allowed"),
            F.sum("weight").cast("decimal(22,4)").alias("total_weight"),
        )
        .filter(col("total_weight") > 0)
    )
    corridor = Decimal(corridor_percent) / 100
    min_payment, max_payment = (
        (col("allowed") * (1 + sign * corridor)).cast("double") for sign in (-1, 1)
    )
    payment = greatest(
        min_payment, least(max_payment, col("base_rate") * col("total_weight"))
    )
    providers_with_rates = join_summary(
        providers, _solve_base_rates(providers, corridor), ["service_year"]
    )
    return providers_with_rates.withColumns(
        {"payment": payment, "payment_ratio": safe_divide(payment, "allowed")}
    )


def _solve_base_rates(providers: DataFrame, corridor: Decimal) -> DataFrame:
    """Solve for each year's base rate exactly, in one sorted pass without iteration.

    Total payment is a piecewise linear function of the rate, with a breakpoint wherever a provider
    leaves its floor or reaches its ceiling. Running sums give the segment before each breakpoint.
    The first breakpoint that reaches the budget identifies the segment containing the solution.
    """
    allowed = col("allowed")
    weight = col("total_weight")
    breakpoint_structs = [
        struct(
            lit(sign).alias("sign"),
            (allowed * (1 - sign * corridor)).cast("decimal(18,4)").alias("amount"),
            weight.cast("decimal(18,4)").alias("weight"),
        )
        for sign in (1, -1)
    ]
    budget_above_floors = providers.groupBy("service_year").agg(
        F.sum(allowed * corridor).alias("budget")
    )
    breakpoints = join_summary(providers, budget_above_floors, ["service_year"]).select(
        "service_year", "providerid", "budget", inline(array(*breakpoint_structs))
    )
    sort_key = struct(safe_divide("amount", "weight"), -col("sign"), "providerid")
    running_sums = {
        "slope": sum_of(col("sign") * col("weight")),
        "offset": sum_of(col("sign") * col("amount")),
    }
    segments = with_preceding(
        breakpoints, ["service_year"], [sort_key], running_sums, hot_in=providers
    )
    slope = col("slope").cast("decimal(19,4)")
    target_amount = (col("budget") + col("offset")).cast("decimal(19,4)")
    candidate_segments = segments.filter(
        (slope > 0) & (slope * col("amount") >= target_amount * col("weight"))
    )
    rate = min_by(safe_divide(target_amount, slope), sort_key)
    return candidate_segments.groupBy("service_year").agg(rate.alias("base_rate"))


def site_of_service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a procedure's combined facility and professional cost across places of service."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return compare_costs_by_site(read_grouped_lines(spark, data_dir), group_codes)


def compare_costs_by_site(
    grouped_lines: DataFrame, group_codes: DataFrame, min_cases: int = 10
) -> DataFrame:
    """Compute the cost per case by group and place of service, along with the group's lowest cost.

    A case is all of a member's facility and professional lines on a day with a procedure. Its group
    and place come from the procedure line with the highest allowed amount, with ties broken by
    lowest line key. Only known places with at least `min_cases` cases qualify for the lowest cost.
    """
    is_in_scope = (
        has_valid_member()
        & isnotnull("fromdate")
        & (is_outpatient() | is_professional())
    )
    allowed = col("allowed")
    is_procedure = (allowed > 0) & (col("finalgrouptype") == _PROCEDURE_TYPE)
    ranking_struct = struct(allowed, bitwise_not(LINE_KEY), "finalgroup", "pos")
    cost_filters = {
        "facility_allowed": is_outpatient(),
        "professional_allowed": is_professional(),
    }
    sites = (
        with_group_attributes(
            grouped_lines.filter(is_in_scope), group_codes, "finalgrouptype"
        )
        .groupBy("member_id", "fromdate")
        .agg(
            F.max(when(is_procedure, ranking_struct)).alias("main"),
            *(
                F.sum(when(condition, allowed)).alias(name)
                for name, condition in cost_filters.items()
            ),
        )
        .filter(isnotnull("main"))
        .groupBy("main.finalgroup", "main.pos")
        .agg(
            count("*").alias("case_count"),
            *(money_sum(name).alias(name) for name in cost_filters),
        )
    )
    cost_per_case = safe_divide(
        col("facility_allowed") + col("professional_allowed"), "case_count"
    )
    is_eligible_site = isnotnull("pos") & (col("case_count") >= min_cases)
    lowest_cost = F.min(when(is_eligible_site, cost_per_case)).over(
        Window.partitionBy("finalgroup")
    )
    return sites.withColumns(
        {"cost_per_case": cost_per_case, "lowest_cost": lowest_cost}
    )
