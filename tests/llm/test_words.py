"""Tests for tokenization, word counts and array helpers against plain Python references."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.arrays import slice_by_budget
from forecourt.llm.batches import with_batch_columns
from forecourt.llm.learning import SparseRows, draw_stratified_sample
from forecourt.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    count_words,
    collect_most_frequent,
    split_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    add_conflicting_columns,
    words,
)


@given(st.lists(st.text()), st.sampled_from([NON_SPACE, ALPHANUMERIC]))
def test_split_words_matches_regex(texts, alphabet):
    actual = split_words([text.encode() for text in texts], alphabet)
    expected = [words(text, f"{alphabet}+") for text in texts]
    assert actual.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert actual.tokens.to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]


@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slices_cover_all_items_within_budget(costs, budget):
    chunks = [costs[span] for span in slice_by_budget(np.array(costs, int), budget)]
    assert sum(chunks, []) == costs
    assert all(sum(chunk) <= budget or len(chunk) == 1 for chunk in chunks)


def test_word_counts_are_exact(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed) for seed in range(30))]
    counts = count_words(documents(spark, texts).repartition(3), "text").collect()
    expected = Counter(word for text in texts for word in words(text))
    assert {bytes(word).decode(): count for word, count in counts} == expected


def test_most_frequent_excludes_ties_spanning_the_limit(spark):
    counts_df = count_words(documents(spark, ["a a a c c b b d"]), "text")
    assert collect_most_frequent(counts_df, 2)["word"].to_pylist() == [b"a"]
    assert collect_most_frequent(counts_df, 3)["word"].to_pylist() == [b"a", b"b", b"c"]


def test_batch_columns_replace_existing_columns_and_are_computed_once(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["é", None, "abc"]), "SIZE", "a.b"
    )
    result_df = with_batch_columns(
        docs_df,
        lambda texts: [[len(t) for t in texts]],
        "size int",
        "text",
        slice_bytes=2,
    )
    assert [(row["size"], row["a.b"]) for row in result_df.collect()] == [
        (2, "extra"),
        (0, "extra"),
        (3, "extra"),
    ]
    assert get_physical_plan(result_df.filter("size > 0")).count("ArrowEvalPython") == 1


def test_sparse_matrix_products_match_dense():
    sparse = SparseRows.root_shares(
        [(np.array([0, 0, 0, 0, 2]), np.array([1, 3, 3, 3, 0]))], 4, 2
    )
    dense = np.array([[0, 0.5, 0, 0.75**0.5], [0] * 4, [1, 0, 0, 0], [0] * 4])
    other = np.arange(8.0).reshape(4, 2)
    assert np.allclose(sparse.times(other), dense @ other)
    assert np.allclose(sparse.transposed_times(other, 4), dense.T @ other)
    assert np.allclose(
        sparse.take(np.array([2, 1, 0])).times(other), dense[[2, 1, 0]] @ other
    )


def test_stratified_sample_respects_limits_and_keeps_rare_class(spark):
    def extract_five_features(texts):
        return SparseRows(
            np.full(len(texts), 5), *np.ones((2, 5 * len(texts)), np.int32)
        )

    docs_df = spark.range(3000).selectExpr("id", "string(id) AS text")
    labels_df = docs_df.selectExpr("id", "if(id < 7, 'rare', 'usual') AS label")
    sample = draw_stratified_sample(
        docs_df, labels_df, extract_five_features, max_rows=100, seed=0
    )
    assert (sample.classes, sample.class_sizes.tolist()) == (
        ["rare", "usual"],
        [7, 2993],
    )
    assert np.bincount(sample.labels).tolist() == [7, 50]
    capped_sample = draw_stratified_sample(
        docs_df, labels_df, extract_five_features, max_rows=100, seed=0, max_values=100
    )
    assert np.bincount(capped_sample.labels).tolist() == [7, 10]
