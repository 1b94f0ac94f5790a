"""Track line codes over time: latest snapshot, history and upserts from a newer grouper version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from claimloom.domain import CODE_COLUMNS, CODE_LIST_COLUMNS, LINE_KEY, NOT_PROCESSED
from claimloom.functions.columns import fill_null
from claimloom.functions.lists import null_if_empty
from claimloom.operators.checks import fail_on_nulls
from claimloom.operators.listings import (
    RESPONSE_ORDER,
    GROUP_LIST,
    LISTING_ORDER,
    RECORD_ORDER,
    deduplicate_responses,
    get_line_listings,
    listings,
    get_latest_listings,
)
from claimloom.operators.ordered import (
    max_of,
    get_latest_per_key,
    sum_of,
    with_preceding,
)
from claimloom.operators.records import decode_valid_records
from claimloom.operators.sizing import hint_merge_unless_small
from claimloom.sources.key_ranges import rewrite_key_ranges, write_by_key_range
from claimloom.sources.storage import (
    materialize,
    resolve_output_folder,
    scratch_space,
    write_table,
)
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_table, read_tables


def latest_line_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exactly one row per claim line with its latest codes."""
    folder = resolve_output_folder(spark, output_dir, "latest_line_groups")
    codes = get_latest_codes(
        *read_tables(spark, data_dir, "claim_lines", "grouped_claims")
    )
    return write_table(codes, f"{folder}/line_level.parquet")


def get_latest_codes(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each line's latest codes, their source response and the line's listing count."""
    line_listings = get_line_listings(
        deduplicate_responses(responses), CODE_LIST_COLUMNS
    )
    latest = get_latest_per_key(
        line_listings, [LINE_KEY], LISTING_ORDER, count("*").alias("listings")
    )
    codes = (
        lines.select(LINE_KEY)
        .join(hint_merge_unless_small(latest), LINE_KEY, "left")
        .fillna({**dict.fromkeys(CODE_COLUMNS, NOT_PROCESSED), "listings": 0})
        .select(LINE_KEY, *CODE_COLUMNS, "result_id", "grouped_at", "listings")
    )
    return fail_on_nulls(codes, [LINE_KEY, *CODE_COLUMNS])


def line_group_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each line's group history so that past reports can be reproduced."""
    folder = resolve_output_folder(spark, output_dir, "line_group_history")
    history = build_group_history(read_table(spark, data_dir, "grouped_claims"))
    return write_table(history, f"{folder}/history.parquet")


def build_group_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per line key and run of same-group listings."""
    group_listings = listings(deduplicate_responses(responses), GROUP_LIST).fillna(
        NOT_PROCESSED, ["finalgroup"]
    )
    all_keys = listings(responses, {})

    def with_running_aggregates(df: DataFrame, **aggregates) -> DataFrame:
        return with_preceding(
            df, [LINE_KEY], LISTING_ORDER, aggregates, hot_in=all_keys
        )

    with_previous = with_running_aggregates(
        group_listings, previous=max_of(struct(*LISTING_ORDER, "finalgroup"))
    )
    starts_version = ~col("finalgroup").eqNullSafe(col("previous.finalgroup"))
    flagged = with_previous.withColumn("opens", starts_version.cast("int")).drop(
        "previous"
    )
    with_version_counts = with_running_aggregates(
        flagged, opened_before=sum_of("opens")
    )

    # A listing that starts a version is also assigned to the previous one to set its `valid_to`.
    own_version = col("opened_before") + col("opens")
    versions = sequence(greatest("opened_before", lit(1)), own_version)
    is_own_version = col("version_no") == own_version
    return (
        with_version_counts.withColumn(
            "version_no", explode(versions.cast("array<int>"))
        )
        .groupBy(LINE_KEY, "version_no")
        .agg(
            F.max(when(is_own_version, col("finalgroup"))).alias("finalgroup"),
            F.min(when(is_own_version, col("grouped_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("grouped_at"))).alias("valid_to"),
            count_if(is_own_version).alias("listings"),
        )
    )


def upsert_line_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert records from a newer grouper version into the line group table.

    If the table does not exist in `output_dir`, it is initialized from the delivered responses.
    """
    responses, records = read_tables(
        spark, data_dir, "grouped_claims", "grouper_records"
    )
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir, "upsert_line_groups")
    )
    if not table.exists:
        write_by_key_range(table, get_latest_groups(responses, RESPONSE_ORDER))
    return upsert_groups(
        table, get_latest_groups(decode_valid_records(records), RECORD_ORDER)
    )


def upsert_groups(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Upsert `source` into the affected key ranges and return all lines with their merge action."""
    with scratch_space(source.sparkSession):
        source = materialize(source)
        unchanged_parts = rewrite_key_ranges(
            table, source, lambda target: merge_groups(target, source)
        )
    audit_defaults = {"previous_group": col("finalgroup"), "merge_action": lit("kept")}
    merged = table.read(table.parts.keys() - unchanged_parts)
    return merged.unionByName(table.read(unchanged_parts).withColumns(audit_defaults))


def get_latest_groups(responses: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Return the latest group for each line key, or `0` if that group is missing or empty."""
    group = fill_null(null_if_empty("finalgroup"), NOT_PROCESSED).alias("finalgroup")
    return get_latest_listings(responses, GROUP_LIST, order=order_by).select(
        LINE_KEY, group
    )


def merge_groups(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge groups and record each action. `NOT_PROCESSED` never overwrites an existing group."""
    old = col("previous_group")
    new = col("finalgroup")
    joined = target.select(LINE_KEY, new.alias("previous_group")).join(
        source, LINE_KEY, "full"
    )
    is_update = (new != old) & (new != NOT_PROCESSED)
    action = when(old.isNull(), "inserted").when(is_update, "updated").otherwise("kept")
    merged_group = when(old.isNull() | is_update, new).otherwise(old)
    return joined.select(
        LINE_KEY, merged_group.alias("finalgroup"), old, action.alias("merge_action")
    )
