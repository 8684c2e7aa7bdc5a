"""Scores whole documents with a gated recurrent language model trained on the corpus itself.

Tokens are a text's lowercased words plus an end-of-sequence (EOS) token. The network predicts
symbols: the most frequent words each have their own, and the rest share one per suffix bucket,
splitting its probability in proportion to their exact corpus counts plus one. Every word therefore
has a probability, and an untrained network matches the add-one unigram baseline reported alongside
it, except that it reserves one unseen word per suffix bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_by_budget, lengths_to_offsets, segment_ids
from forecourt.llm.batches import SLICE_BYTES, text_slices, to_utf8, with_batch_columns
from forecourt.llm.learning import Adam
from forecourt.llm.recurrent import END, Network, log_likelihoods, train
from forecourt.llm.words import (
    TokenizedTexts,
    count_words,
    lookup_word_ids,
    collect_most_frequent,
    split_words,
)
from forecourt.sources.scratch import materialize

# Words without a dedicated symbol are bucketed by their last two bytes, modulo this prime.
SUFFIX_BUCKETS = 251
# Maximum number of word counts in one task's hash table, at about 100 bytes each.
MAX_HASHED_WORDS = 500_000
# The network needs many texts to fill a batch, but stores them as two-byte symbols. Tokenized words
# take ten times as much memory, so vocabulary lookups use smaller batches.
SCORING_BYTES = 40 * SLICE_BYTES
LOOKUP_BYTES = 6 * SLICE_BYTES


@dataclass(frozen=True)
class Lexicon:
    """Common words in descending count order, with symbols for the top words and suffix buckets.

    ``log_counts`` holds log10(count + 1) per word, plus a trailing zero for all other words.
    A symbol's mass is the sum of (count + 1) over the tokens mapped to it.
    """

    words: pa.Array
    log_counts: np.ndarray
    word_symbols: np.ndarray
    ending_symbols: np.ndarray
    masses: np.ndarray

    def encode(self, words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Encode texts as EOS-terminated symbols, given their ``word_ids`` in this lexicon."""
        symbols = self.ending_symbols[_hash_suffixes(words)]
        in_shortlist = (word_ids >= 0) & (word_ids < len(self.word_symbols))
        symbols[in_shortlist] = self.word_symbols[word_ids[in_shortlist]]
        return np.insert(symbols, np.cumsum(words.counts), END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, with a DataFrame of all training word counts and the corpus totals."""

    network: Network
    window: int
    lexicon: Lexicon
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    *,
    hidden: int = 16,
    classes: int = 24,
    class_size: int = 24,
    window: int = 16,
    phases: int = 3,
    learning_rate: float = 0.03,
    common_words: int = 1 << 18,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them for one epoch.

    Texts are split into ``phases`` by hash. In each phase, every partition trains a local copy of
    the network, and the parameters are averaged, weighted by token count (McDonald, Hall and Mann,
    2010). Training is therefore deterministic for a given partitioning. Only the ``common_words``
    most frequent words are sent to the tasks; this limit does not affect any count. Null text is
    treated as empty, duplicate rows are counted separately, and empty input gives an untrained
    model.
    """
    if not SUFFIX_BUCKETS < classes * class_size <= np.iinfo(np.int16).max:
        raise ValueError(
            f"classes times class_size must be above {SUFFIX_BUCKETS} and below 32768"
        )
    texts = docs.select(F.col(text_column).alias("text"))
    counts = materialize(count_words(texts, "text"))
    n_texts = texts.count()

    suffix_bucket = (
        F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).cast("int") % SUFFIX_BUCKETS
    )
    bucket_totals = np.zeros((SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *totals in (
        counts.groupBy(suffix_bucket).agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_totals[bucket] = totals
    top_words = collect_most_frequent(counts, common_words)
    lexicon = _build_lexicon(
        top_words, bucket_totals.sum(axis=1), n_texts, classes * class_size
    )

    network = Network.from_frequencies(
        lexicon.masses.reshape(classes, class_size), hidden, seed
    )
    assigned_phase = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(phases))
    for phase in range(phases):
        phase_lr = learning_rate * (1 - phase / phases)
        network = _train_phase(
            texts.filter(assigned_phase == phase), network, lexicon, window, phase_lr
        )
    n_words, n_distinct = bucket_totals.sum(axis=0).tolist()
    return LanguageModel(
        network,
        window,
        lexicon,
        counts,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
    )


def score_likelihood(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the log10 probability of each row's full text as ``score``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the add-one
    unigram ``base_score`` and the network's ``perplexity``. Null or empty text is one EOS token.
    Common words are looked up within each task. Only the remaining words, none of which was
    frequent in training, are shuffled for the join with their counts.
    """
    network = model.network
    lexicon = model.lexicon
    window = model.window

    def score_batch(texts: list[bytes]) -> tuple:
        *numeric_arrays, rare_words = zip(*_encode_texts(lexicon, texts))
        symbols, lengths, log_masses, log_counts = map(np.concatenate, numeric_arrays)
        log_probs = log_likelihoods(network, symbols, lengths, window) / math.log(10)
        return lengths, log_probs - log_masses, log_counts, pa.concat_arrays(rare_words)

    input_df = docs.select(id_column, text_column).toDF("id", "text")
    schema = "n_tokens bigint, log_rates double, log_counts double, rare array<binary>"
    scored = with_batch_columns(
        input_df, score_batch, schema, "text", slice_bytes=SCORING_BYTES
    )
    scored = materialize(
        scored.drop("text").withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    rare_word_stats = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(_counts_with_join_hint(model), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = (
        F.col("log_counts") + F.zeroifnull("log_rare") + math.log10(model.texts + 1)
    )
    n_unknown = F.col("n_rare") - F.zeroifnull("found") + int(model.texts == 0)
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    log_prob = log_counts + F.col("log_rates")
    return scored.join(rare_word_stats, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / F.col("n_tokens")).alias("perplexity"),
    )


def _counts_with_join_hint(model: LanguageModel) -> DataFrame:
    """Hint a hash join only if the counts fit in memory: it avoids sorting but cannot spill."""
    n_partitions = int(
        model.counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits_in_memory = model.distinct_tokens <= MAX_HASHED_WORDS * n_partitions
    return model.counts.hint("shuffle_hash" if fits_in_memory else "merge")


def _encode_texts(lexicon: Lexicon, texts: list[bytes]) -> Iterator[tuple]:
    def split_by_size(items: list[bytes], max_bytes: int) -> Iterator[list[bytes]]:
        return (
            items[span]
            for span in slice_by_budget([len(text) for text in items], max_bytes)
        )

    for batch in split_by_size(texts, LOOKUP_BYTES):
        tokenized_chunks = [
            split_words(chunk) for chunk in split_by_size(batch, SLICE_BYTES)
        ]
        for words, word_ids in zip(
            tokenized_chunks, lookup_word_ids(tokenized_chunks, lexicon.words)
        ):
            yield _encode_words(lexicon, words, word_ids)


def _encode_words(
    lexicon: Lexicon, words: TokenizedTexts, word_ids: np.ndarray
) -> tuple:
    """Return symbols and per-text lengths, log masses, common-word log counts and rare words."""
    doc_idx = segment_ids(words.counts)
    symbols = lexicon.encode(words, word_ids)
    lengths = words.counts + 1
    log_masses = np.add.reduceat(
        np.log10(lexicon.masses)[symbols], lengths_to_offsets(lengths)[:-1]
    )
    log_counts = np.bincount(doc_idx, lexicon.log_counts[word_ids], len(lengths))
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_idx[word_ids < 0], minlength=len(lengths))),
        words.tokens.filter(word_ids < 0).cast(pa.binary()),
    )
    return symbols, lengths, log_masses, log_counts, rare_words


def _hash_suffixes(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    last_idx = words.offsets[1:] - 1
    penultimate_bytes = np.where(last_idx > words.offsets[:-1], data[last_idx - 1], 0)
    return (penultimate_bytes.astype(np.int32) * 256 + data[last_idx]) % SUFFIX_BUCKETS


def _build_lexicon(
    top_words: pa.Table, suffix_masses: np.ndarray, n_texts: int, n_symbols: int
) -> Lexicon:
    """Assign symbol ids by descending mass, so that a class holds symbols of similar frequency."""
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    counts = top_words["count"].to_numpy()
    shortlist_size = min(len(words), n_symbols - SUFFIX_BUCKETS - 1)
    word_masses = counts[:shortlist_size] + 1
    excluded_masses = np.bincount(
        _hash_suffixes(split_words(words[:shortlist_size].to_pylist())),
        word_masses,
        SUFFIX_BUCKETS,
    )
    unsorted_masses = np.concatenate([word_masses, suffix_masses - excluded_masses + 1])
    symbol_ids = (np.argsort(np.argsort(-unsorted_masses, kind="stable")) + 1).astype(
        np.int16
    )
    # Symbols left unused by a small vocabulary get near-zero probability.
    masses = np.full(n_symbols, 1e-12)
    masses[END], masses[symbol_ids] = n_texts + 1, unsorted_masses
    log_counts = np.append(np.log10(counts + 1), 0)
    return Lexicon(
        words,
        log_counts,
        symbol_ids[:shortlist_size],
        symbol_ids[shortlist_size:],
        masses,
    )


def _train_phase(
    texts: DataFrame,
    network: Network,
    lexicon: Lexicon,
    window: int,
    learning_rate: float,
) -> Network:
    # Training needs only the shortlist of words with dedicated symbols.
    shortlist = lexicon.words.take(np.arange(len(lexicon.word_symbols)))
    lexicon = replace(lexicon, words=shortlist, log_counts=np.zeros(0))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = replace(network, values=network.values.copy())
        optimiser = Adam(local_network.values, epsilon=1e-4)
        n_tokens = 0
        for column in (batch.column(0) for batch in batches if batch.num_rows):
            chunks = (
                split_words(column[span].to_pylist()) for span in text_slices(column)
            )
            symbols = np.hstack(
                [lexicon.encode(w, w.looked_up(lexicon.words)) for w in chunks]
            )
            train(local_network, optimiser, symbols, window, learning_rate)
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {"seen": [n_tokens], "values": [local_network.values]}
            )

    avg_params = (
        texts.select(to_utf8("text").alias("text"))
        .mapInArrow(train_partition, "seen bigint, values array<float>")
        .select("seen", F.posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg(
            (
                F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
            ).alias("value")
        )
        .toArrow()
        .sort_by("place")["value"]
    )
    return (
        replace(network, values=avg_params.to_numpy().astype(np.float32))
        if len(avg_params)
        else network
    )
