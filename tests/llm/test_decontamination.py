"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import find_benchmark_overlap
from forecourt.llm.words import ALPHANUMERIC
from forecourt.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    prose,
    add_conflicting_columns,
    words,
)


@settings(deadline=None)
@given(st.integers(1, 11), st.integers(1, 4), st.integers(0, 700), st.integers(0, 99))
def test_search_finds_all_occurrences(pattern_length, alphabet_size, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, alphabet_size, (20, pattern_length)), axis=0)
    text = np.concatenate(
        [rng.integers(-1, alphabet_size, text_length), *patterns[: text_length % 3]]
    )
    matches = [
        pair for batch in WuManber(patterns).search(text) for pair in zip(*batch)
    ]
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = (
        (start, tuple(text[start : start + pattern_length]))
        for start in range(len(text))
    )
    assert sorted(matches) == [
        (start, pattern_ids[w]) for start, w in windows if w in pattern_ids
    ]


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 10)))
    assert len(matcher.candidate_ends(rng.integers(0, 1000, 100_000))) < 500


def reference_overlap(text, items):
    doc_words = words(text, f"{ALPHANUMERIC}+")
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text, f"{ALPHANUMERIC}+")
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_overlap_matches_reference_for_any_block_size(spark, block_bytes):
    item_words = prose("item", 1200).split()
    items = [
        *[
            (2, " ".join(item_words)),
            (10, " ".join(item_words[495:520])),
            (3, "two, words"),
            (3, "ÀÉ"),
        ],
        *[(4, None), (5, "?!"), (None, "one"), (6, "again " * 12), (6, "again " * 12)],
    ]
    rng = random.Random(0)
    spans = [(rng.randrange(1200), rng.randint(7, 25)) for _ in range(40)]
    spans += [(490, 40), (1190, 10)]
    texts = [
        f"{prose(start, 9)} {'--'.join(item_words[start : start + n])} {prose(n, 5)}"
        for start, n in spans
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "àé",
        texts[0],
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "digest", "row", "more", "n_words", "item"
    )
    result = find_benchmark_overlap(
        docs, create_df(spark, "benchmark", items), block_bytes=block_bytes
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    actual = [
        (row.n_words, row.hit_words, row.item_ids, row.contaminated) for row in rows
    ]
    assert actual == [reference_overlap(text, items) for text in texts]
    assert ("Join" in get_physical_plan(result)) == (block_bytes == 4_000)


def test_empty_benchmark_flags_no_documents(spark):
    docs = create_df(spark, "documents", [(None, "some words"), (None, "some words")])
    result = find_benchmark_overlap(docs, create_df(spark, "benchmark", []))
    assert [(row.n_words, row.contaminated) for row in result.collect()] == [
        (2, False)
    ] * 2
