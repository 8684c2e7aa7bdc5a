"""Test the corpus queries and pipeline on sample and empty tables."""

import html
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm import queries, queries_sql
from forecourt.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_results_equal, run_sql

QUERIES = (
    queries.page_main_text,
    queries.document_likelihood,
    queries.credential_findings,
    queries.document_quality,
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.host_rule_verdicts,
    queries.document_languages,
    queries.url_verdicts,
    queries.source_mix,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def root(samples):
    return str(samples / "sf0.01")


def stored(root, table_name):
    return pq.read_table(f"{root}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, root):
    expected = run_sql(root, queries_sql.BENCHMARK_OVERLAP)
    assert_results_equal(queries.benchmark_overlap(spark, root), expected)


def test_extracts_article_text_from_sample_pages(spark, root):
    actual = collect_by_id(queries.page_main_text(spark, root), "page_id")
    for page in stored(root, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n".join(filter(None, lines))


@pytest.mark.parametrize(
    ("query", "answer", "name", "truth"),
    [
        (queries.document_quality, "predicted", "labels", "quality"),
        (queries.document_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_held_out_accuracy(spark, root, query, answer, name, truth):
    predictions = collect_by_id(query(spark, root).filter("held_out"))
    rows = [row for row in stored(root, name) if row["doc_id"] in predictions]
    is_correct = [predictions[row["doc_id"]][answer] == row[truth] for row in rows]
    assert len(is_correct) > 100 and sum(is_correct) / len(is_correct) > 0.97


def test_rnn_outperforms_unigram_baseline_on_held_out_documents(spark, root):
    rows = queries.document_likelihood(spark, root).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in rows) > 0.9 * len(rows) > 100


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid_rows = [(n, prose(n), "xx", f"source{n % 2}", 1) for n in range(60)]
    corrupted_rows = [
        (n, prose(n).replace(" ", "### "), "xx", "source0", 1) for n in range(60, 90)
    ]
    # This is a dummy token, not a real credential.
    credential_row = (92, f"{prose(92)} token=made-up-for-the-test", None, None, 1)
    rows = [
        *valid_rows,
        valid_rows[3],
        *corrupted_rows,
        (90, prose(1), "xx", "source0", 1),
        (91, prose("item")),
        credential_row,
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    root = write_corpus(tmp_path, labels=labels, benchmark=[(1, prose("item", 18))])
    docs = create_df(spark, "documents", rows)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        docs = materialize(
            stage(
                spark, add_conflicting_columns(docs, "predicted", "row", "taken"), root
            )
        )
        outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    ids = [[row.doc_id for row in output] for output in outputs]
    assert ids[0] == sorted([*range(60), 3, 90, 91, 92])
    assert ids[1] == [*range(60), 91, 92]
    assert ids[2] == ids[3] == [*range(60), 92]
    redacted = f"{prose(92)} token=[REDACTED]"
    assert list(map(tuple, outputs[3])) == [
        *valid_rows,
        (92, redacted, None, None, len(redacted)),
    ]
    assert ids[4].count(92) == 3 and set(ids[4]) < set(ids[3])


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id for row in result} <= {3, 4, 5, 6, 7, None}
    assert sum(row.taken for row in result) == pytest.approx(20_014, abs=100)


def test_cli_writes_mixed_corpus(spark, tmp_path):
    root = write_corpus(tmp_path, documents=enumerate(prose(n % 5) for n in range(8)))
    corpus_pipeline.main([root, f"{root}/mixed"])
    output_table = pq.read_table(f"{root}/mixed").sort_by("doc_id")
    assert output_table["text"].to_pylist() == [prose(n) for n in range(5)]
