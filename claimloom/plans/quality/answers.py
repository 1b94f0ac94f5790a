"""Data quality checks for grouper responses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from claimloom.domain import (
    KEY_LIST_COLUMN,
    LINE_KEY,
    MAX_RESPONSE_LINES,
    NOT_PROCESSED,
    UNASSIGNED_GROUP,
)
from claimloom.functions.columns import (
    MONEY_TYPE,
    prevent_inlining,
    money_sum,
    fill_null,
    safe_divide,
)
from claimloom.functions.dates import month_start
from claimloom.functions.lines import is_processed
from claimloom.functions.lists import item_count, items
from claimloom.functions.parsing import PAYMENT_TYPE, try_parse
from claimloom.operators.listings import (
    GROUP_LIST,
    deduplicate_responses,
    get_latest_listings,
)
from claimloom.operators.unpack import ITEM_NO
from claimloom.sources.tables import read_table, read_tables

_COUNTED_LISTS = {
    "key_items": KEY_LIST_COLUMN,
    "group_items": "itemfinalgroup",
    "type_items": "itemfinalgrouptype",
    "category_items": "itemfinalgroupcategory",
}

# The claim total is a 32-bit float, so allow half a cent plus a relative floating-point tolerance.
_HALF_CENT = 0.005
_FLOAT_TOLERANCE = 1e-6

_EDIT_CODE_PATTERN = "(?s).{1,4}"


def list_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answers whose key and code lists differ in length."""
    return find_list_length_mismatches(read_table(spark, data_dir, "grouped_claims"))


def find_list_length_mismatches(
    responses: DataFrame, max_lines: int = MAX_RESPONSE_LINES
) -> DataFrame:
    """Classify unequal list lengths as `capped` (truncated at the grouper's limit) or `mismatch`."""
    min_length = least(*_COUNTED_LISTS)
    counts = [item_count(source).alias(name) for name, source in _COUNTED_LISTS.items()]
    return (
        responses.select("result_id", *counts)
        .filter(min_length != greatest(*_COUNTED_LISTS))
        .distinct()
        .withColumn(
            "verdict", when(min_length >= max_lines, "capped").otherwise("mismatch")
        )
        .withColumn("uncovered_keys", col("key_items") - min_length)
    )


def payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose line payments, visit payments and claim total do not reconcile."""
    return find_unbalanced_answers(read_table(spark, data_dir, "grouped_claims"))


def find_unbalanced_answers(responses: DataFrame) -> DataFrame:
    """Return processed responses with mismatched totals or an unparseable payment."""
    payment_summaries = responses.filter(is_processed()).select(
        "result_id",
        "totalpayment",
        prevent_inlining(_summarize_payments("itemtotalpayment")).alias("lines"),
        prevent_inlining(_summarize_payments("visittotalpayment")).alias("visits"),
    )
    item_sum = col("lines.sum").cast("double")
    abs_diff = F.abs(col("totalpayment").cast("double") - item_sum)
    balances = payment_summaries.select(
        "result_id",
        col("lines.sum").alias("item_sum"),
        col("visits.sum").alias("visit_sum"),
        "totalpayment",
        (col("lines.unreadable") + col("visits.unreadable")).alias("unreadable_items"),
        (col("lines.sum") == col("visits.sum")).alias("visits_agree"),
        fill_null(
            abs_diff <= _HALF_CENT + _FLOAT_TOLERANCE * F.abs(item_sum), False
        ).alias("total_agrees"),
    )
    is_balanced = (
        col("visits_agree") & col("total_agrees") & (col("unreadable_items") == 0)
    )
    return deduplicate_responses(balances.filter(~is_balanced))


def _summarize_payments(list_column: str) -> Column:
    """Return a struct with the total of parsed payments (`sum`) and the failure count (`unreadable`)."""

    def build_summary(total: Column, invalid_count: Column) -> Column:
        return struct(
            total.cast(MONEY_TYPE).alias("sum"), invalid_count.alias("unreadable")
        )

    def add_payment(acc: Column, amount: Column) -> Column:
        invalid_count = acc["unreadable"] + amount.isNull().cast("int")
        return build_summary(acc["sum"] + fill_null(amount, 0), invalid_count)

    amounts = transform(items(list_column), lambda item: try_parse(item, PAYMENT_TYPE))
    return aggregate(amounts, build_summary(lit(0), lit(0)), add_payment)


def edit_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grouper's edit codes per provider to show why claims are flagged or rejected."""
    return count_edit_codes(read_table(spark, data_dir, "grouped_claims"))


def count_edit_codes(responses: DataFrame) -> DataFrame:
    """Count responses and rejections per provider and four-character edit code."""
    codes = regexp_extract_all(fill_null("claimedits", ""), lit(_EDIT_CODE_PATTERN), 0)
    # Add an empty sentinel code to every response; its count is the provider's total.
    codes_with_sentinel = array_union(codes, lit([""]))
    provider = col("nationalprovideridentifier").alias("providerid")
    counts = (
        deduplicate_responses(responses)
        .withColumn("edit_code", explode(codes_with_sentinel))
        .groupBy(provider, "edit_code")
        .agg(
            count("*").alias("answer_count"),
            count_if(~is_processed()).alias("refused_count"),
        )
    )
    total_responses = F.max("answer_count").over(Window.partitionBy("providerid"))
    shares = counts.withColumn(
        "answer_share", safe_divide("answer_count", total_responses)
    )
    return shares.filter(col("edit_code") != "")


def reconcile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claim lines and their paid amounts against the grouper's responses."""
    return summarize_line_outcomes(
        *read_tables(spark, data_dir, "claim_lines", "grouped_claims")
    )


def summarize_line_outcomes(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Count lines and sum paid amounts by month and outcome. Unmatched response keys are `orphan`."""
    latest_listings = get_latest_listings(responses, GROUP_LIST, ["claimprocessedflag"])
    source_lines = lines.select(
        col(LINE_KEY).cast("string"),
        month_start("fromdate").alias("service_month"),
        "paid",
        lit(True).alias("is_line"),
    )
    group = fill_null("finalgroup", "")
    outcome = (
        when(isnull("is_line"), "orphan")
        .when(isnull(ITEM_NO), "not_returned")
        .when(~fill_null(is_processed(), False), "refused")
        .when(col(ITEM_NO) > MAX_RESPONSE_LINES, "over_cap")
        .when(group.isin("", NOT_PROCESSED), "no_code")
        .when(group == UNASSIGNED_GROUP, "unassigned")
        .otherwise("grouped")
    )
    return (
        source_lines.join(latest_listings, LINE_KEY, "full")
        .groupBy("service_month", outcome.alias("outcome"))
        .agg(count("*").alias("line_count"), money_sum("paid").alias("paid"))
    )
