"""A quality classifier built from a small set of interpretable rules over text statistics.

Each decision path in a random forest gives a conjunction of conditions, and a lasso logistic
regression selects and weights a few of them (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008). The rules are compiled into a single native Spark column expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, struct

from claimloom.llm.rule_fitting import Rule, extract_forest_rules, fit_lasso_logistic
from claimloom.llm.statistics import COUNTS_SCHEMA, to_struct_array, compute_text_counts
from claimloom.llm.texts import iter_text_blocks, make_text_udf
from claimloom.llm.training import collect_labelled_sample

# Each statistic is a ratio of text counts, given as (numerator, denominator).
STATISTICS = {
    "words": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "letterless_share": ("n_letterless_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as `intercept` plus the weights of all matching rules.

    Each rule is a SQL predicate on the `STATISTICS`, which are all 0 for a null or empty text. The
    statistics depend only on the full text, so duplicate rows get the same score.
    """

    intercept: float
    rules: Sequence[tuple[str, float]]

    def probability(self) -> Column:
        """Return the probability of high quality as an expression on `with_statistics` columns."""
        terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and the text statistics for each row."""
        score = self.probability().alias("score")
        return with_statistics(docs, "doc_id").select("doc_id", score, *STATISTICS)

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score at or above `threshold`."""
        rows = with_statistics(docs.select("text", struct("*").alias("row")), "row")
        return rows.filter(self.probability() >= threshold).select("row.*")


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_trees: int = 30,
    max_depth: int = 4,
    penalty: float = 0.002,
    max_rows: int = 6000,
    max_bytes: int = 16 * 2**20,
) -> RuleEnsemble:
    """Train on a bounded sample from `collect_labelled_sample`; label 1 means high quality.

    A higher `penalty` selects fewer rules. If either class is missing, the model has no rules and
    scores every text with the smoothed fraction of positive labels.
    """
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    is_positive = sample["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return RuleEnsemble(
            math.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)), []
        )
    counts = [
        pa.table(compute_text_counts(block))
        for _, block in iter_text_blocks(sample["text"])
    ]
    counts_df = docs.sparkSession.createDataFrame(
        pa.concat_tables(counts).combine_chunks()
    )
    features = np.column_stack(_compute_ratios(counts_df).toArrow().columns)
    rules, rule_matrix = extract_forest_rules(features, is_positive, n_trees, max_depth)
    intercept, weights = fit_lasso_logistic(
        rule_matrix, is_positive, sample["weight"].to_numpy(), penalty
    )
    selected_rules = [
        (_rule_to_sql(rule), weight)
        for rule, weight in zip(rules, weights.tolist())
        if weight
    ]
    return RuleEnsemble(
        intercept, sorted(selected_rules, key=lambda rule: -abs(rule[1]))
    )


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and add the `STATISTICS` of each row's text."""
    counts = make_text_udf(
        lambda texts: to_struct_array(compute_text_counts(texts)), COUNTS_SCHEMA
    )("text")
    counts_df = docs.select(*columns, counts.alias("counts"))
    return _compute_ratios(counts_df.select(*columns, "counts.*"), *columns)


def _compute_ratios(counts_df: DataFrame, *columns: str) -> DataFrame:
    ratios = (
        f"{num} / greatest({denom}, 1) AS {name}"
        for name, (num, denom) in STATISTICS.items()
    )
    return counts_df.selectExpr(*columns, *ratios)


def _rule_to_sql(rule: Rule) -> str:
    names = list(STATISTICS)
    return " AND ".join(
        f"{names[i]} {op} {threshold!r}D" for (i, op), threshold in sorted(rule.items())
    )
