"""Scores hosts by how often their documents fail heuristic quality rules.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts.
This keeps a few bad documents from blocking a small host, while a large low-quality host is blocked
entirely, including its documents that pass the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import hash_tuples, segment_ids
from forecourt.llm.batches import with_batch_columns
from forecourt.llm.words import TokenizedTexts, non_blank_lines, split_words
from forecourt.sources.scratch import materialize, staged

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maximum prior strength in documents, used when sampling noise explains all between-host variance.
MAX_PRIOR_DOCUMENTS = 1_000

# ASCII whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts.

    The first two are base rules, which reject a document directly. Violating any of the first four
    counts towards the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return each row's quality metrics, ``base_failed`` flag, host status and ``kept`` flag.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by repeated 5-grams). Null text has no words and fails.
    Duplicate rows are counted separately. Rows with a null host have a null ``host_rate`` and are
    checked against the base rules only.
    """
    input_df = docs.select(id_column, host_column, text_column).toDF(
        "id", "host", "text"
    )
    schema = ", ".join(f"{name} bigint" for name in (*METRIC_COLUMNS, "n_lines"))
    words, chars, symbols, duplicates, repeats = map(F.col, METRIC_COLUMNS)
    base_failed = (words < thresholds.min_words) | (
        100 * repeats > thresholds.max_repeat_percent * words
    )
    failed = (
        base_failed
        | (100 * symbols > thresholds.max_symbol_percent * chars)
        | (100 * duplicates > thresholds.max_duplicate_line_percent * F.col("n_lines"))
    )
    metrics_df = materialize(
        with_batch_columns(input_df, _compute_metrics, schema, "text").drop("text")
    )
    host_scores = score_hosts(
        metrics_df.withColumn("failed", failed), thresholds.max_host_failure_rate
    )

    # Both sides are materialized, so Spark can broadcast a small host table or split skewed keys.
    blocked = F.coalesce("blocked", F.lit(False))
    return metrics_df.join(host_scores, "host", "left").select(
        F.col("id").alias(id_column),
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~blocked).alias("kept"),
        "host",
        F.col("rate").alias("host_rate"),
        blocked.alias("host_blocked"),
    )


def score_hosts(outcomes: DataFrame, max_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into a smoothed failure ``rate`` and a ``blocked`` flag.

    A host is blocked if its rate is above ``max_rate`` and two posterior standard deviations above
    the corpus rate, so corpus-wide failures do not block individual hosts.
    """
    totals = (
        outcomes.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    with staged(totals) as host_counts:
        prior_mean, prior_strength = fit_beta_prior(host_counts)
        posterior_strength = F.col("documents") + prior_strength
        rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
        is_outlier = (
            rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_strength + 1)) > prior_mean
        )
        score_columns = {"rate": rate, "blocked": (rate > max_rate) & is_outlier}
        return materialize(host_counts.withColumns(score_columns))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) by the method of moments (Kleinman, 1973)."""
    n = F.col("documents").cast("double")
    k = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
    ).first()
    if not n_hosts:
        return 0.0, float(MAX_PRIOR_DOCUMENTS)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - mean * n_failures - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, float(MAX_PRIOR_DOCUMENTS)
    return mean, float(
        np.clip(max_overdispersion / overdispersion - 1, 1, MAX_PRIOR_DOCUMENTS)
    )


def _compute_metrics(texts: list[bytes]) -> tuple:
    words = split_words(texts, lower=False)
    lines_per_doc = [non_blank_lines(text) for text in texts]
    return (
        words.counts,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_doc],
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated n-grams, found by hash and verified by exact match."""
    word_ids = words.numbered()[0]
    doc_idx = segment_ids(words.counts)
    starts = np.flatnonzero(
        doc_idx[: 1 - REPEAT_WINDOW] == doc_idx[REPEAT_WINDOW - 1 :]
    )

    def get_ngram_keys(starts: np.ndarray) -> list[np.ndarray]:
        return [doc_idx[starts], *(word_ids[starts + n] for n in range(REPEAT_WINDOW))]

    hashes = hash_tuples(
        *get_ngram_keys(starts), bits=(4 * len(starts) + 1).bit_length()
    )
    starts = starts[np.bincount(hashes)[hashes] > 1]
    starts = starts[np.lexsort(get_ngram_keys(starts))]
    is_dup = np.logical_and.reduce(
        [key[1:] == key[:-1] for key in get_ngram_keys(starts)]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.r_[starts[1:][is_dup], starts[:-1][is_dup]][:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(doc_idx[is_repeated], minlength=len(words.counts))
