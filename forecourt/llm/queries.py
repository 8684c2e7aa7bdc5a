"""Applies each corpus operator, with production settings, to the tables in one directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from forecourt.llm.decontamination import find_benchmark_overlap
from forecourt.llm.extraction import extract_main_text, fit_shape_weights
from forecourt.llm.host_rules import apply_host_rules
from forecourt.llm.language_id import fit_language_codes, identify_languages
from forecourt.llm.lm_scoring import fit_language_model, score_likelihood
from forecourt.llm.mixing import plan_mix
from forecourt.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from forecourt.llm.simhash import near_duplicate_groups
from forecourt.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_segmenter,
    fit_url_model,
    has_unwanted_host_word,
)

# Holdout split for each model, as (number of folds, index of the fold excluded from training).
LIKELIHOOD_FOLD = (7, 2)
QUALITY_FOLD = (3, 1)
LANGUAGE_FOLD = (5, 0)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC-32 of their id string; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the training folds, with a length bucket as metadata."""
    length = F.greatest(F.coalesce("n_chars", F.length("text")), F.lit(1))
    train_labels = labels.filter(~held_out(*QUALITY_FOLD))
    return fit_quality_model(docs, train_labels, metadata=[F.floor(F.log2(length))])


def cyclic_source_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, root, "pages")
    extracted = extract_main_text(pages, fit_shape_weights(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's likelihood under recurrent and unigram models of the corpus."""
    docs = read_table(spark, root, "documents")
    scores = score_likelihood(
        docs, fit_language_model(docs.filter(~held_out(*LIKELIHOOD_FOLD)))
    )
    return scores.select("doc_id", held_out(*LIKELIHOOD_FOLD), *scores.columns[1:])


def credential_findings(spark: SparkSession, root: str) -> DataFrame:
    """Return the credentials found in each document, with counts and a digest of strong matches.

    Each span covers the full match, so for an assignment it includes the variable name.
    """
    kinds = F.lit([pattern.kind for pattern in CREDENTIAL_PATTERNS])

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["label_start"]
        span = F.concat_ws(":", kind, start, finding["end"]).alias("span")
        return F.struct(
            start.alias("start"), F.array_position(kinds, kind).alias("rank"), span
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.array_sort(F.transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    strong_findings = F.filter("findings", lambda finding: finding["strong"])
    return find_credentials(read_table(spark, root, "documents")).select(
        "doc_id",
        *(
            count_findings(pattern.kind)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.strong
        ),
        F.sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, root, "labels"))
    )
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, root, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def host_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Check each document against the quality rules, treating its source as the host."""
    return apply_host_rules(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of each document."""
    docs = read_table(spark, root, "documents")
    model = fit_language_codes(docs.filter(~held_out(*LANGUAGE_FOLD)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(*LANGUAGE_FOLD), "lang_pred", "score", "ambiguous"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Check whether each page's URL is allowed, fitting the hostname segmenter on the page text."""
    pages = read_table(spark, root, "pages")
    segmenter = fit_segmenter(
        pages, F.regexp_replace("html", r"<[^<>]*>|&#?\w{1,32};", " ")
    )
    model = fit_url_model(pages, has_unwanted_host_word(), segmenter)
    return filter_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, root, "documents")
    return plan_mix(docs, cyclic_source_weights(docs)).documents.drop(
        "digest", "pieces"
    )
