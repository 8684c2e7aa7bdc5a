"""Tokenizes texts and counts the words of a corpus."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.batches import text_slices, to_utf8

# Word character classes. Both match all non-ASCII values, so they work on characters and bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts: concatenated word bytes, word offsets and word counts per text."""

    data: bytes
    offsets: np.ndarray
    counts: np.ndarray

    @property
    def tokens(self) -> pa.Array:
        """The words as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary."""
        encoded = self.tokens.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def looked_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is absent."""
        return lookup_word_ids([self], vocabulary)[0]


def lookup_word_ids(
    chunks: Sequence[TokenizedTexts], vocabulary: pa.Array
) -> list[np.ndarray]:
    """Look up word ids for several chunks together, so a large vocabulary is hashed only once."""
    word_ids = pc.index_in(
        pa.chunked_array([chunk.tokens for chunk in chunks]), vocabulary
    )
    bounds = np.cumsum([chunk.counts.sum() for chunk in chunks])
    return np.split(word_ids.fill_null(-1).to_numpy(), bounds[:-1])


def split_words(
    texts: Sequence[bytes], alphabet: str = NON_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Tokenize UTF-8 texts into maximal runs of ``alphabet``, optionally lowercasing A-Z first."""
    match_alphabet = re.compile(alphabet.encode()).match
    separators = bytes(byte for byte in range(128) if not match_alphabet(bytes([byte])))
    joined = b" ".join([b"", *texts, b""])
    joined = joined.lower() if lower else joined
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_indices = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    data = joined.translate(None, separators)
    return TokenizedTexts(
        data, lengths_to_offsets(ends - starts), np.diff(first_word_indices)
    )


def non_blank_lines(text: bytes) -> list[bytes]:
    """Split on line feeds, dropping empty and whitespace-only lines."""
    return [line for line in text.split(b"\n") if line.strip()]


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(
    df: DataFrame, text: str | Column, alphabet: str = NON_SPACE
) -> DataFrame:
    """Return every lowercased ``word`` (binary) with its exact ``count``.

    Each batch is pre-aggregated before the shuffle, so frequent words do not cause skew.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column(0) for batch in batches if batch.num_rows):
            chunks = (
                split_words(texts[chunk].to_pylist(), alphabet)
                for chunk in text_slices(texts)
            )
            word_counts = pa.chunked_array(
                [chunk.tokens for chunk in chunks]
            ).value_counts()
            words = word_counts.field("values").cast(texts.type)
            yield pa.record_batch({"word": words, "count": word_counts.field("counts")})

    partial_counts = df.select(to_utf8(text).alias("text")).mapInArrow(
        count_batches, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` most frequent words, sorted by descending ``count``, then ``word``.

    If a tie straddles the limit, all tied rows are excluded. The cutoff comes from a histogram of
    the counts, which avoids sorting the full vocabulary.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > limit
    ]
    top_words = counts.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])
