"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row row_key size cell copies kept score verdict counts start shared tag bin before draw label"
).split()

_SYLLABLES = "ka lo mi ne su ra tü vé on ish ber dal".split()
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_documents(texts: Iterable[str | None]) -> list[Document]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def odd_documents() -> list[Document]:
    """Return edge cases: nulls in each column, empty, blank and long texts, duplicate rows and IDs."""
    rng = random.Random(5)
    long_text = generate_text(rng, 200_000)
    duplicate_text = generate_text(rng, 120)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\v\f\r", "a"),
        (4, "one", "b"),
        (5, "ONE", "b"),
        (6, "no\u00a0break \u2003wide\x1fgap \x00nul 😀 É\r\nÉ\r\nÉ", "ü"),
        (7, long_text, "b"),
        (8, long_text[:700_000] + " tail", None),
        (9, duplicate_text, "a"),
        (9, duplicate_text, "a"),
        (9, generate_text(rng, 90), "a"),
        (None, duplicate_text, "b"),
        (None, generate_text(rng, 70), None),
        (None, None, None),
        (-10, duplicate_text.replace(" ", "  "), "a"),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with a few partitions and `COLLIDING_COLUMNS` appended."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in documents], _SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
    )


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order. Use `sort_rows` to order expected rows to match."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert df.columns == [*_SCHEMA.names, *COLLIDING_COLUMNS]
    assert set(collect_sorted_rows(df, *COLLIDING_COLUMNS)) <= {
        tuple(COLLIDING_COLUMNS)
    }
