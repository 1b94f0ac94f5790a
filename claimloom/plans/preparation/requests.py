"""Build request records from claim lines, export them, and unpack them back into lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, DecimalType, StructType

from claimloom.domain import KEY_LIST_COLUMN, LINE_KEY, NO_PROCEDURE
from claimloom.functions.charsets import replace_unencodable, encode_windows_1252
from claimloom.functions.csv_text import record_text
from claimloom.functions.lists import null_if_empty
from claimloom.functions.parsing import PAYMENT_TYPE, try_parse
from claimloom.operators.conform import conform
from claimloom.operators.requests import prepare_requests
from claimloom.operators.unpack import ITEM_NO, explode_lists
from claimloom.sources.schema_files import load_packaged_schema, request_schema
from claimloom.sources.storage import resolve_output_folder, scratch_space, write_table
from claimloom.sources.tables import read_table, read_tables

_TEXT_LISTS = {
    "modifier": "itemmodifier1",
    "modifier2": "itemmodifier2",
    "revcode": "itemrevenuecode",
    "pos": "itemplaceofservice",
}
_TYPED_LISTS = {
    "units": ("itemunitsofservice", DecimalType(9, 1)),
    "charge": ("itemcharges", PAYMENT_TYPE),
    "fromdate": ("itemservicedate", DateType()),
}


def prepare_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schema: StructType | None = None,
) -> DataFrame:
    """Build the grouper's 56-field request records from claim lines and members.

    Writes the requests to `claims.parquet` and all line keys to `base_table.parquet` for a later run.
    """
    folder = resolve_output_folder(spark, output_dir, "prepare_claims")
    lines, members = read_tables(spark, data_dir, "claim_lines", "members")
    with scratch_space(spark):
        claims, base_table = prepare_requests(lines, members, schema)
        write_table(base_table, f"{folder}/base_table.parquet")
        return write_table(claims, f"{folder}/claims.parquet")


def conform_to_schema(
    spark: SparkSession, data_dir: str, *, schema: StructType | None = None
) -> DataFrame:
    """Cast claim lines to the declared extract schema. Values that cannot be cast become null."""
    lines = read_table(spark, data_dir, "claim_lines")
    return conform(lines, schema or load_packaged_schema("line_extract"))


def export_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write submitted claims as files for a grouper that runs outside the cluster."""
    folder = resolve_output_folder(spark, output_dir, "export_request_files")
    claims = read_table(spark, data_dir, "submitted_claims")
    return write_request_files(claims, f"{folder}/requests").select(
        "submission_id", "record_text"
    )


def write_request_files(requests: DataFrame, path: str) -> DataFrame:
    """Write headerless Windows-1252 CSV files and return the requests with `record_text` added."""
    records = requests.withColumn("record_text", record_text(request_schema()))
    sanitized = records.withColumn("record_text", replace_unencodable("record_text"))
    # The text writer copies a string's bytes unchanged, regardless of encoding.
    sanitized.select(encode_windows_1252("record_text").cast("string")).write.text(path)
    return sanitized


def unpack_submitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct typed claim lines from claims that are only available as request records."""
    return explode_request_lines(read_table(spark, data_dir, "submitted_claims"))


def explode_request_lines(submitted: DataFrame) -> DataFrame:
    """Return one row per submission and line key. Missing, empty and unparseable items become null.

    Submitters trim trailing empty items, so list lengths are not required to match here.
    """
    list_columns = {
        LINE_KEY: null_if_empty(KEY_LIST_COLUMN),
        "hcpcs": "procedurehcpcs",
        "professional": "itemprofessionalserviceflag",
        **_TEXT_LISTS,
        **{name: source for name, (source, _) in _TYPED_LISTS.items()},
    }
    hcpcs = col("hcpcs")
    professional = col("professional")
    return explode_lists(
        submitted, list_columns, ["submission_id", "patientid"]
    ).select(
        "submission_id",
        ITEM_NO,
        null_if_empty(LINE_KEY).alias(LINE_KEY),
        "patientid",
        when(~hcpcs.isin("", NO_PROCEDURE), hcpcs).alias("hcpcs"),
        *(null_if_empty(name).alias(name) for name in _TEXT_LISTS),
        *(
            try_parse(name, data_type).alias(name)
            for name, (_, data_type) in _TYPED_LISTS.items()
        ),
        when(professional.isin("0", "1"), professional == "1").alias("professional"),
    )
