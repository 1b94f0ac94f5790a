"""Run the grouper on a DataFrame of requests and return a DataFrame of responses."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.domain import KEY_LIST_COLUMN
from claimloom.functions.charsets import escape_keys, unescape_keys
from claimloom.functions.csv_text import record_text
from claimloom.grouper import program as task_code
from claimloom.grouper.program import (
    ANSWER_LAYOUT,
    FAILURE_COLUMNS,
    REQUEST_LAYOUT,
    GrouperProgram,
    answer_partition,
    fingerprint_records,
)
from claimloom.sources.files import HadoopFolder
from claimloom.sources.layouts import validate_layout, render_layout
from claimloom.sources.schema_files import full_answer_schema, request_schema

cloudpickle.register_pickle_by_value(task_code)


def run_grouper(
    requests_df: DataFrame,
    program: GrouperProgram,
    response_schema: StructType | None = None,
    response_layout: str | None = None,
    *,
    isolate_crashes: bool = False,
    sent: Accumulator | None = None,
) -> DataFrame:
    """Run the grouper on each partition of `requests_df`, sending all columns.

    Responses use the full layout unless both a custom layout and its schema are provided. A
    layout that does not match its schema is rejected immediately. Every action on the result
    reruns the grouper, so materialize it first. Streaming DataFrames are also supported.

    The task fails if the grouper crashes or does not return a response for every claim. With
    `isolate_crashes`, the failing claims are isolated instead, and each produces a row with only
    `failed_request` and `failure` populated. Materializing the result adds the
    `requests_fingerprint` to the `sent` accumulator.
    """
    if requests_df.columns != request_schema().names and not program.is_given(
        REQUEST_LAYOUT
    ):
        raise ValueError(
            "records are read by position, so these columns need a request layout"
        )
    if response_layout is not None:
        program = program.with_file(ANSWER_LAYOUT, response_layout)
    if program.is_given(ANSWER_LAYOUT) != (response_schema is not None):
        raise ValueError("an answer schema and an answer layout must be given together")
    schema = response_schema or full_answer_schema()
    for option, layout_schema in (
        (REQUEST_LAYOUT, requests_df.schema),
        (ANSWER_LAYOUT, schema),
    ):
        if not program.is_given(option):
            layout = render_layout(layout_schema, for_input=option == REQUEST_LAYOUT)
            program = program.with_file(option, layout)
        elif (layout := _get_layout_text(program, option)) is not None:
            validate_layout(layout, layout_schema)

    records_df = _serialize_requests(requests_df)
    if program.error_log_dir:
        log_dir = HadoopFolder(requests_df.sparkSession, program.error_log_dir)
        program = replace(program, error_log_dir=log_dir.uri)
        # Sort so that a retried task repeats the same grouper runs and overwrites their logs.
        # Streams cannot be sorted, but the source replays a micro-batch in the same order.
        records_df = (
            records_df
            if records_df.isStreaming
            else records_df.sortWithinPartitions("record")
        )

    fields = [StructField(f.name, f.dataType, True, f.metadata) for f in schema]
    arrow_schema = to_arrow_schema(StructType(fields))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = batches if sent is None else fingerprint_records(batches, sent)
        return answer_partition(batches, program, arrow_schema, isolate_crashes)

    if isolate_crashes:
        fields += [StructField(name, StringType()) for name in FAILURE_COLUMNS]
    unescaped_cols = {
        field.name: unescape_keys(field.name).alias(field.name, metadata=field.metadata)
        for field in schema
        if field.name.lower() == KEY_LIST_COLUMN
    }
    return records_df.mapInArrow(process_partition, StructType(fields)).withColumns(
        unescaped_cols
    )


def requests_fingerprint(requests_df: DataFrame) -> int:
    """Compute a content fingerprint of the requests without running the grouper."""
    accumulator = requests_df.sparkSession.sparkContext.accumulator(0)
    records_df = _serialize_requests(requests_df)
    hashed_df = records_df.mapInArrow(
        lambda batches: fingerprint_records(batches, accumulator), records_df.schema
    )
    hashed_df.write.format("noop").mode("append").save()
    return accumulator.value


def settings_fingerprint(
    program: GrouperProgram, response_schema: StructType, response_layout: str | None
) -> str:
    """Return a SHA-256 digest of all settings that affect the grouper responses."""
    layouts = [
        _get_layout_text(program, option) for option in (REQUEST_LAYOUT, ANSWER_LAYOUT)
    ]
    settings = [program.command, dict(program.options), dict(program.files), layouts]
    payload = [*settings, response_schema.simpleString(), response_layout]
    return sha256(json.dumps(payload, default=str, sort_keys=True).encode()).hexdigest()


def _serialize_requests(requests_df: DataFrame) -> DataFrame:
    escaped_cols = {
        name: escape_keys(name)
        for name in requests_df.columns
        if name.lower() == KEY_LIST_COLUMN
    }
    return requests_df.withColumns(escaped_cols).select(
        record_text(requests_df.schema).alias("record")
    )


def _get_layout_text(program: GrouperProgram, option: str) -> str | None:
    """Return the layout text, or None if it is unset or its file exists only on the executors."""
    if option not in program.options:
        return program.files.get(option)
    path = Path(str(program.options[option]))
    return (
        path.read_text(encoding="utf-8-sig", errors="replace")
        if path.is_file()
        else None
    )
