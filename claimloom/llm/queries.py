"""Corpus jobs that run each operator with production settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from claimloom.llm.exact_dedup import find_copies
from claimloom.llm.jaccard_join import JaccardJoin
from claimloom.llm.mixing import plan_mixture
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality_rules import train_quality_rules
from claimloom.llm.rule_ensemble import train_rule_ensemble
from claimloom.llm.sharding import assign_shards
from claimloom.llm.substring_dedup import SubstringDedup
from claimloom.llm.toxicity import train_toxicity
from claimloom.llm.url_filter import classify_urls, build_rule_table
from claimloom.sources.tables import get_table_path

SHARDS = 8
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read each labelled `doc_id` with its `quality` or `toxic` column aliased to `label`."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def cycled_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, threshold=0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_rule_ensemble(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, threshold=0.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its quality verdict."""
    docs = read_corpus_table(spark, data_dir)
    report = train_quality_rules(docs, read_labels(spark, data_dir, "quality")).report(
        docs
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return report.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    groups = JaccardJoin().groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 400-byte substrings and summarize the remaining text."""
    report = SubstringDedup(keep_first=False).report(read_corpus_table(spark, data_dir))
    return report.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mixture the size of the corpus, with at most three copies per document."""
    plan = plan_mixture(read_corpus_table(spark, data_dir), cycled_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_copies(read_corpus_table(spark, data_dir)).drop("n_chunks", "row_key")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of equal row count and add a text checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-word sequences with no adjacent duplicates."""
    return pack_documents(read_corpus_table(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        quality_verdicts,
        quality_scores,
        url_verdicts,
        exact_copies,
        near_duplicate_groups,
        repeated_passages,
        source_mixture,
        packed_sequences,
        shard_assignment,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_prediction(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
