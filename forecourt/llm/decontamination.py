"""Detects benchmark contamination in documents using word-level Wu-Manber search."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from forecourt.llm.batches import text_or_empty, to_utf8, with_batch_columns
from forecourt.llm.words import ALPHANUMERIC, lower_ascii, split_words
from forecourt.llm.wu_manber import WuManber
from forecourt.sources.scratch import materialize, staged

# Long items are split into overlapping passages of this many n-grams to balance block sizes.
PASSAGE_WINDOWS = 500
_ARRAY_COLUMNS = ("hit_words", "item_ids")


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 4 << 20,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Annotate each document with the words that match a benchmark n-gram, and the matched items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``window`` consecutive words of an item; a shorter item is one n-gram, and an empty or null
    item has none. The new columns are ``n_words``, ``hit_words`` (0-based positions), ``item_ids``
    (distinct, sorted as strings) and ``contaminated``. An item with a null ID still matches words
    but is not listed; rows that share an ID count as one item.

    The benchmark is sent to tasks in blocks of about ``block_bytes`` of text, whose lookup tables
    are roughly 20 times that size. Each block requires one scan of the documents, and the results
    do not depend on the number of blocks. A single block requires no shuffle.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(F.col(item_id_column).cast("string"), item_text_column)
    digest = F.sha2(to_utf8(text_column), 256)
    with staged(_split_passages(items.toDF("item", "text"), window)) as passages:
        passage_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item"))
        num_blocks = max(
            math.ceil(
                (passages.agg(F.sum(passage_bytes)).first()[0] or 0) / block_bytes
            ),
            1,
        )
        assigned_block = F.pmod(F.xxhash64("item", "text"), F.lit(num_blocks))

        def search_block(df: DataFrame, block_id: int) -> DataFrame:
            index = _BenchmarkIndex(
                passages.filter(assigned_block == block_id).toArrow(), window
            )
            schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
            return with_batch_columns(
                df, index.search, schema, text_column, slice_bytes=2 << 20
            )

        overlaps = search_block(docs, 0)
        extra_overlaps = [
            materialize(
                search_block(docs.select(text_column), block_id)
                .filter(F.size("hit_words") > 0)
                .select(digest.alias("digest"), *_ARRAY_COLUMNS)
                .distinct()
            )
            for block_id in range(1, num_blocks)
        ]
    if extra_overlaps:
        overlaps = _merge_overlaps(
            overlaps, reduce(DataFrame.unionByName, extra_overlaps), text_column
        )
    return overlaps.withColumn("contaminated", F.size("hit_words") > 0)


def _split_passages(items: DataFrame, window: int) -> DataFrame:
    pattern = F.lit(f"{ALPHANUMERIC}+")
    words = F.regexp_extract_all(lower_ascii(text_or_empty("text")), pattern, 0)
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    passages = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(PASSAGE_WINDOWS)),
        lambda start: F.array_join(
            F.slice("words", start, PASSAGE_WINDOWS + window - 1), " "
        ),
    )
    exploded = items.withColumn("words", words).select(
        "item", F.explode(passages).alias("text")
    )
    return (
        exploded.filter(F.col("text") != "")
        .select("item", to_utf8("text").alias("text"))
        .distinct()
    )


def _merge_overlaps(
    overlaps: DataFrame, extra_overlaps: DataFrame, text_column: str
) -> DataFrame:
    """Merge the remaining blocks' matches into each row, joining on the text digest."""
    overlaps_by_digest = extra_overlaps.groupBy("digest").agg(
        F.struct(
            *(F.flatten(F.collect_list(name)).alias(name) for name in _ARRAY_COLUMNS)
        ).alias("more")
    )
    keyed_rows = overlaps.select(
        F.sha2(to_utf8(text_column), 256).alias("digest"), F.struct("*").alias("row")
    )
    row = F.col("row")
    for name in _ARRAY_COLUMNS:
        merged = F.array_union(
            F.col("row")[name], F.coalesce(F.col("more")[name], F.array())
        )
        row = row.withField(name, F.array_sort(merged))
    joined = keyed_rows.join(materialize(overlaps_by_digest), "digest", "left")
    return joined.select(row.alias("row")).select("row.*")


class _BenchmarkIndex:
    """Index of one benchmark block: a matcher per n-gram length, and each pattern's source items.

    Separate matchers prevent a short item from reducing the shift distance for all other patterns.
    """

    def __init__(self, passages: pa.Table, window: int) -> None:
        words = split_words(passages["text"].to_pylist(), ALPHANUMERIC)
        word_ids, self._vocabulary = words.numbered()
        self._items = passages["item"].to_pylist()
        self._matchers = []
        lengths = np.minimum(words.counts, window)
        offsets = lengths_to_offsets(words.counts)
        for length in np.unique(lengths):
            passage_ids = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[passage_ids] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            ngrams = ngrams[concat_ranges(offsets[passage_ids], ngram_counts)]
            order = np.lexsort(ngrams.T)
            ngrams = ngrams[order]
            source_passages = np.repeat(passage_ids, ngram_counts)[order]
            bounds = np.flatnonzero(
                np.r_[True, (ngrams[1:] != ngrams[:-1]).any(axis=1), True]
            )
            self._matchers.append(
                (WuManber(ngrams[bounds[:-1]]), bounds, source_passages)
            )

    def search(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return each text's word count, matched word positions and matched item IDs."""
        words = split_words(texts, ALPHANUMERIC)
        word_ids = words.looked_up(self._vocabulary)
        doc_ids = segment_ids(words.counts)
        hit_mask = np.zeros(len(word_ids), bool)
        items_by_doc = [set() for _ in texts]
        for matcher, bounds, source_passages in self._matchers:
            for starts, patterns in matcher.search(word_ids):
                in_same_doc = doc_ids[starts] == doc_ids[starts + matcher.length - 1]
                starts = starts[in_same_doc]
                patterns = patterns[in_same_doc]
                hit_mask[starts[:, None] + np.arange(matcher.length)] = True
                matched_docs, patterns = np.divmod(
                    np.unique(doc_ids[starts] << 32 | patterns), 1 << 32
                )
                matched_docs, offsets = np.unique(matched_docs, return_index=True)
                for doc_id, doc_patterns in zip(
                    matched_docs, np.split(patterns, offsets[1:])
                ):
                    passage_ids = source_passages[
                        concat_ranges(
                            bounds[doc_patterns],
                            bounds[doc_patterns + 1] - bounds[doc_patterns],
                        )
                    ]
                    items_by_doc[doc_id].update(
                        self._items[i] for i in np.unique(passage_ids)
                    )
        hit_indices = np.flatnonzero(hit_mask)
        offsets = lengths_to_offsets(words.counts)
        positions = (hit_indices - offsets[doc_ids[hit_indices]]).astype(np.int32)
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hit_indices, offsets), positions
        )
        return (
            words.counts,
            hit_words,
            [sorted(item_ids - {None}) for item_ids in items_by_doc],
        )
