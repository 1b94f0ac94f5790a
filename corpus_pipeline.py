"""Build training sequences from raw documents: filter, exact and near deduplication, mix and pack.

Each stage takes a SparkSession, the documents from the previous stage, and the data directory. All
but the last preserve the document schema and pass extra columns through unchanged, whatever their
names. Every stage processes texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.frames import store
from claimloom.llm.jaccard_join import JaccardJoin
from claimloom.llm.mixing import mix_sources
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality_rules import train_quality_rules
from claimloom.llm.queries import cycled_weights, read_corpus_table, read_labels
from claimloom.sources.storage import scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules trained on the labels in `sf_dir`.

    Null and empty texts are dropped as too short; a text exactly at a threshold is kept. Only the
    text is evaluated, so a null ID or source has no effect, and duplicate rows are either all kept
    or all dropped.
    """
    return train_quality_rules(docs, read_labels(spark, sf_dir, "quality")).filter(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    The longest is kept, with ties broken by smallest ID, nulls last. Null, empty and blank texts
    are treated as equal. Duplicate rows are reduced to one. The source is ignored.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Null IDs sort last, and tied or duplicate rows are reduced to one. Null, empty and blank texts
    match nothing, so all of them are kept. The source is ignored.
    """
    return JaccardJoin().deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    Null sources and IDs are treated as ordinary values. Null, empty and blank texts add no words
    and are dropped. Duplicate rows are counted separately, and ties are broken by a seeded hash, so
    the result is deterministic.
    """
    return mix_sources(docs, cycled_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, keeping copies of a document in separate sequences.

    A text longer than a sequence is split into chunks; a null, empty or blank text yields a row
    with no bin. Duplicate rows are numbered in `copy`, and equal-length chunks are placed by ID.
    Null sources and IDs are treated as ordinary values, and extra columns are dropped.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as a Parquet table.

    The intermediate tables remain in the shared directory until the final result is stored.
    """
    docs = read_corpus_table(spark, sf_dir)
    with scratch_space(spark) as persist_result:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return persist_result(docs)
