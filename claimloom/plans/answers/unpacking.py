"""Convert grouper responses into typed columns, line-level rows and visit-level rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimloom.domain import KEY_LIST_COLUMN
from claimloom.functions.lines import is_processed
from claimloom.functions.lists import items
from claimloom.functions.parsing import PAYMENT_TYPE, WEIGHT_TYPE, try_parse
from claimloom.operators.listings import deduplicate_responses
from claimloom.operators.records import RECORD_TEXT, decode_records
from claimloom.operators.unpack import LINE_LISTS, unpack_answers
from claimloom.sources.storage import resolve_output_folder, write_table
from claimloom.sources.tables import read_table

_ITEM_LISTS = {
    **LINE_LISTS,
    "visitid": "itemvisitid",
    "packagingflag": "itempackagingflag",
    "discountingflag": "itemmultiprocdiscountingflag",
}


def decode_grouper_records(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode raw grouper output into typed columns and flag malformed records."""
    records = read_table(spark, data_dir, "grouper_records")
    return decode_records(records, schema, strict=strict).drop(
        "written_at", RECORD_TEXT
    )


def unpack_claim_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lists: Mapping[str, str] = _ITEM_LISTS,
    strict: bool = False,
) -> DataFrame:
    """Explode each response's codes, visit IDs and flags into one row per line.

    `lists` maps output column names to response list columns. Responses with mismatched list
    lengths are quarantined in `set_aside.parquet` or, if `strict`, fail the query.
    """
    responses = read_table(spark, data_dir, "grouped_claims")
    if not strict:
        folder = resolve_output_folder(spark, output_dir, "unpack_claim_items")
        invalid_responses = unpack_answers(responses, lists).set_aside
        write_table(
            deduplicate_responses(invalid_responses), f"{folder}/set_aside.parquet"
        )
    return unpack_answers(
        deduplicate_responses(responses), lists, ["result_id"], strict=strict
    ).lines


def unpack_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response visit, with its weight, payment, line count and main group."""
    return extract_visits(read_table(spark, data_dir, "grouped_claims"))


def extract_visits(responses: DataFrame) -> DataFrame:
    """Extract visits from processed responses. A visit's main line has the highest weight.

    Position n of a response's lists describes both line n and visit n. Both are emitted as rows
    keyed by visit, so a single aggregation combines them without a join.
    """
    lists = {
        "line_key": KEY_LIST_COLUMN,
        "line_visit": "itemvisitid",
        "line_group": "itemfinalgroup",
        "line_weight": "itemadjustedgroupweight",
        "weight": "visitadjustedgroupweight",
        "payment": "visittotalpayment",
    }
    zipped = arrays_zip(*(items(source).alias(name) for name, source in lists.items()))
    exploded = (
        deduplicate_responses(responses.filter(is_processed()))
        .select("result_id", "patientid", posexplode(zipped).alias("index", "item"))
        .select(
            "result_id", "patientid", (col("index") + 1).alias("position"), "item.*"
        )
        .withColumn("is_line", explode(lit([True, False])))
    )
    is_line = col("is_line")
    position = col("position")
    visit_key = when(is_line, col("line_visit")).otherwise(position.cast("string"))
    weight = try_parse("line_weight", WEIGHT_TYPE)
    main_line_candidate = struct(weight, -position, "line_group", "line_key")
    visits = exploded.groupBy("result_id", "patientid", visit_key).agg(
        F.max(when(~is_line, struct(position, "weight", "payment"))).alias("visit"),
        count_if(is_line).cast("int").alias("line_count"),
        F.max(when(is_line & weight.isNotNull(), main_line_candidate)).alias("main"),
    )
    return visits.filter(isnotnull("visit.payment")).select(
        "result_id",
        col("visit.position").alias("visit_no"),
        "patientid",
        "line_count",
        try_parse("visit.weight", WEIGHT_TYPE).alias("weight"),
        try_parse("visit.payment", PAYMENT_TYPE).alias("payment"),
        col("main.line_group").alias("main_group"),
        col("main.line_key").alias("main_key"),
    )
