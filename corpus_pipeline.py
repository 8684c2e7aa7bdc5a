"""Five-stage pipeline that builds a source-weighted training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the ``documents``
schema; extra input columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.credentials import redact_credentials
from forecourt.llm.decontamination import find_benchmark_overlap
from forecourt.llm.mixing import apply_mix, plan_mix, write_shards
from forecourt.llm.quality_classifier import score_quality
from forecourt.llm.queries import cyclic_source_weights, train_quality_model, read_table
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.sources.scratch import make_loop_materializer

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as empty, and duplicate rows get the same prediction. If there are no
    labels, all rows are kept.
    """
    scored_df = score_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.filter(F.col("predicted") == 1).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    overlap_df = find_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return overlap_df.filter(~F.col("contaminated")).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and clean rows are unchanged."""
    return _recompute_n_chars(redact_credentials(_with_text_digest(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    Returns one row per ``repeat``, with its word count (``taken``) and ``shard``. Texts with no
    words are dropped, null counts as its own source, and duplicate rows are separate documents.
    """
    mix_plan = plan_mix(docs, cyclic_source_weights(docs))
    return _recompute_n_chars(apply_mix(_with_text_digest(docs), mix_plan))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Each intermediate output is deleted once the next is written, so at most two are on disk.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_loop_materializer()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mixed training corpus."
    )
    parser.add_argument(
        "tables", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(SparkSession.builder.getOrCreate(), args.tables), args.output)


def _with_text_digest(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS, F.xxhash64("text").alias("text_digest"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text no longer matches ``text_digest``."""
    text_changed = F.xxhash64("text") != F.col("text_digest")
    n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).drop("text_digest")


if __name__ == "__main__":
    main()
