"""Allows or blocks URLs by explicit rules, falling back to a classifier when no rule matches.

Host names concatenate words, so a unigram model segments them by Viterbi search. Multinomial naive
Bayes then scores the words of the host and of the path.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import to_utf8, with_batch_columns
from forecourt.llm.words import ALPHANUMERIC, count_words, collect_most_frequent
from forecourt.operators.partitioning import prepare_for_skew_join
from forecourt.sources.scratch import materialize, staged

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24

# Words that mark a host as gambling, pornography, drug spam, piracy or advertising.
UNWANTED_WORDS = """
    ads adserver adult bets betting camgirl casino casinos cialis escort escorts gambling jackpot
    keygen lottery payday pills poker porn porno roulette slots viagra warez xxx
""".split()

# Common words in site names, added to the vocabulary even if the corpus lacks them.
SITE_WORDS = """
    app art bank best big blog bonus book books buy car cash cheap city click cloud club code com
    daily data deals docs easy edu education example fast food forum free game games garden gov
    group guide health home hot hub info library life live local lucky mail market media money music
    my net news now online open org photo play press recipes research review school science shop
    site sport sports star store tech the today top track travel university video web wiki win world
    www your
""".split()

# Each letter starts up to MAX_WORD_LENGTH substrings, so names are processed in small slices.
_NAME_SLICE_BYTES = 1 << 14

_URL_PATTERN = re.compile(rb"://([^/?#]*)([^?#]*)")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host followed by the path prefix."""
        return self.host + self.path


@dataclass(frozen=True)
class Segmenter:
    """A unigram model: each word's negative log probability, plus out-of-vocabulary penalties.

    ``costs`` is shipped to every task. Any remaining words are in the ``rare`` DataFrame, which
    holds each ``word`` and its relative frequency in the corpus, ``share``.
    """

    costs: Mapping[str, float]
    unknown_word_cost: float = 12.0
    unknown_letter_cost: float = 3.0
    rare: DataFrame | None = None

    def split(self, name: str) -> list[str]:
        """Return the most likely segmentation of ``name``; use :func:`with_url_words` in bulk."""
        if self.rare is None:
            return self.search(name, {})
        matches = self.rare.filter(F.col("word").isin(self.missing(name)))
        return self.search(name, dict(matches.collect()))

    def missing(self, name: str) -> list[str]:
        """Return the substrings of ``name`` that are candidate words but are not in ``costs``."""
        windows = (name[start : start + MAX_WORD_LENGTH] for start in range(len(name)))
        substrings = {
            window[:end] for window in windows for end in range(1, len(window) + 1)
        }
        return [substring for substring in substrings if substring not in self.costs]

    def search(self, name: str, frequencies: Mapping[str, float]) -> list[str]:
        """Segment ``name`` by linear-time Viterbi search, given its rare words' ``frequencies``."""
        rare_costs = {
            word: -math.log(frequency) for word, frequency in frequencies.items()
        }

        def word_cost(word: str) -> float:
            return (
                rare_costs[word]
                if word in rare_costs
                else self.costs.get(word, math.inf)
            )

        best = [(0.0, 0)]
        unknown = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(unknown, (best[-1][0] + self.unknown_word_cost, end - 1))
            unknown = (cost + self.unknown_letter_cost, start)
            known = (
                (best[start][0] + word_cost(name[start:end]), start)
                for start in range(max(end - MAX_WORD_LENGTH, 0), end)
            )
            best.append(min(unknown, *known))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes as log odds of blocking: a prior plus a log likelihood ratio per word occurrence.

    ``evidence`` is shipped to every task. Any remaining words are in the ``rare`` DataFrame, which
    holds each ``word`` and its likelihood ``ratio`` before taking the logarithm.
    """

    segmenter: Segmenter
    prior: float
    evidence: Mapping[str, float]
    rare: DataFrame | None = None


def fit_segmenter(
    corpus: DataFrame,
    text: str | Column = "text",
    *,
    max_words: int = 50_000,
    extra_words: Iterable[str] = (*UNWANTED_WORDS, *SITE_WORDS),
) -> Segmenter:
    """Fit a unigram segmenter to the word counts of a corpus.

    ``extra_words`` get a relative frequency of at least 1e-4, so an empty corpus works too. At most
    ``max_words`` others are held in memory and the rest in a table; this does not affect results.
    """
    word = F.col("word").cast("string")
    # Words that can never match a substring of a name only count towards the total.
    valid_word = F.when(
        F.is_valid_utf8(word) & (F.length(word) <= MAX_WORD_LENGTH), word
    )
    extra_words = list(extra_words)
    with staged(
        count_words(corpus, text, ALPHANUMERIC).withColumn("word", valid_word)
    ) as counts:
        total = counts.agg(F.sum("count")).first()[0] or 1
        words = counts.dropna().withColumn("share", F.col("count") / total)
        frequencies, rare = _split_vocabulary(words, "share", max_words)
    if rare is not None:
        frequencies |= dict(rare.filter(F.col("word").isin(extra_words)).collect())
    frequencies |= {word: max(frequencies.get(word, 0), 1e-4) for word in extra_words}
    return Segmenter(
        {word: -math.log(frequency) for word, frequency in frequencies.items()},
        rare=rare,
    )


def with_url_words(
    urls: DataFrame, segmenter: Segmenter, *, url_column: str = "url"
) -> DataFrame:
    """Add the ``host`` of each URL and its segmented ``host_words`` and ``path_words``."""
    local_segmenter = replace(segmenter, rare=None)

    def tokenize_batch(addresses: list[bytes], splits: list[dict]) -> tuple:
        hosts, _, host_words, path_words = zip(
            *_tokenize_urls(addresses, splits, local_segmenter)
        )
        return hosts, host_words, path_words

    schema = "host string, host_words array<string>, path_words array<string>"
    return _with_lookups(
        urls,
        tokenize_batch,
        schema,
        url_column,
        _rare_splits_lookup(urls, segmenter, url_column),
    )


def has_unwanted_host_word(words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Return a weak label: whether ``host_words`` contains any of ``words``."""
    return F.arrays_overlap("host_words", F.lit(list(words)))


def fit_url_model(
    urls: DataFrame,
    blocked: Column,
    segmenter: Segmenter,
    *,
    max_words: int = 200_000,
    smoothing: float = 0.1,
    url_column: str = "url",
) -> UrlModel:
    """Fit a naive Bayes classifier on all ``urls`` and their full vocabulary.

    ``blocked`` is the label, and may use the columns of :func:`with_url_words`. Rows with a null
    label or no host are ignored. A host counts once per label and word, so that large sites do not
    dominate the model. Without examples of both labels, the model is neutral and allows every URL.

    At most ``max_words`` words are held in memory and the rest in a table; scores are unaffected.
    """
    labelled = with_url_words(urls, segmenter, url_column=url_column).select(
        "host",
        blocked.alias("blocked"),
        # Add an empty sentinel word to every host; its counts give the class prior.
        F.explode(F.concat(F.array(F.lit("")), "host_words", "path_words")).alias(
            "word"
        ),
    )
    occurrences = labelled.filter(
        F.col("blocked").isNotNull() & (F.col("host") != "")
    ).distinct()
    aggregates = F.count("*").alias("count"), F.count_if("blocked").alias("bad")
    with staged(occurrences.groupBy("word").agg(*aggregates)) as counts:
        rates_df = counts.groupBy(F.col("word") == "").agg(
            F.sum("bad") / F.sum("count")
        )
        block_rates = dict(rates_df.collect())
        host_block_rate = block_rates.get(True, 0)
        word_block_rate = block_rates.get(False, 0)
        if not 0 < word_block_rate < 1:
            return UrlModel(segmenter, 0.0, {})
        # Smooth each class in proportion to its size, or rare words would favour the minority class.
        count, num_blocked = F.col("count"), F.col("bad")
        ratio = (num_blocked / word_block_rate + smoothing) / (
            (count - num_blocked) / (1 - word_block_rate) + smoothing
        )
        ratios = counts.filter(F.col("word") != "").withColumn("ratio", ratio)
        frequent, rare = _split_vocabulary(ratios, "ratio", max_words)
    evidence = {word: math.log(ratio) for word, ratio in frequent.items()}
    return UrlModel(
        segmenter, math.log(host_block_rate / (1 - host_block_rate)), evidence, rare
    )


def filter_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict``, ``block_score`` and ``words``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The
    longest matching rule applies, and ``block`` wins ties. If no rule matches, a URL is blocked when
    the model's ``block_score`` exceeds 0.5. Rows are shuffled only if the model has a table of
    rare words to join.
    """
    rules_by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {rule.name} is neither {ALLOW} nor {BLOCK}"
            )
        rules_by_host.setdefault(rule.host.lower(), []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    local_segmenter = replace(model.segmenter, rare=None)
    prior = model.prior
    evidence = model.evidence

    def classify_url(url: tuple, ratios: Mapping[str, float]) -> tuple:
        host, path, host_words, path_words = url
        labels = host.split(".")
        words = host_words + path_words
        domains = (".".join(labels[-n:]) for n in range(1, max_labels + 1))
        matches = (
            r
            for domain in domains
            for r in rules_by_host.get(domain, ())
            if path.startswith(r.path)
        )
        rule = max(
            matches,
            key=lambda r: (len(r.name), r.verdict == BLOCK, r.name),
            default=None,
        )
        log_odds = prior + sum(
            evidence.get(word, math.log(ratios.get(word, 1))) for word in words
        )
        verdict = rule.verdict if rule else BLOCK if log_odds > 0 else ALLOW
        return (
            host,
            path,
            rule and rule.name,
            verdict,
            (1 + math.tanh(log_odds / 2)) / 2,
            words,
        )

    def classify_batch(
        addresses: list[bytes], splits: list[dict], ratios: list[dict]
    ) -> list[tuple]:
        return list(
            zip(
                *map(
                    classify_url,
                    _tokenize_urls(addresses, splits, local_segmenter),
                    ratios,
                )
            )
        )

    schema = (
        "host string, path string, rule string, verdict string, block_score double, "
        "words array<string>"
    )
    splits = _rare_splits_lookup(urls, model.segmenter, url_column)
    ratios = _rare_ratios_lookup(urls, model, splits, url_column)
    return _with_lookups(urls, classify_batch, schema, url_column, splits, ratios)


def _split_vocabulary(
    counts: DataFrame, value_column: str, limit: int
) -> tuple[dict, DataFrame | None]:
    """Return a dict of values for up to ``limit`` frequent words, and a table of the rest, if any."""
    frequent = collect_most_frequent(counts, limit).to_pydict()
    rare = (
        counts.filter(F.col("count") < min(frequent["count"]))
        if frequent["count"]
        else counts
    )
    rare_table = (
        None if rare.isEmpty() else materialize(rare.select("word", value_column))
    )
    return dict(zip(frequent["word"], frequent[value_column])), rare_table


def _rare_splits_lookup(
    urls: DataFrame, segmenter: Segmenter, url_column: str
) -> DataFrame | None:
    """Build a per-URL lookup from name to words, for names whose segmentation rare words change."""
    if segmenter.rare is None:
        return None
    local_segmenter = replace(segmenter, rare=None)
    keys_schema = "keys array<string>"

    def extract_url_names(addresses: list[bytes]) -> list[list]:
        return [
            [
                _extract_names(host) + _extract_names(path)
                for host, path in map(_parse_host_and_path, addresses)
            ]
        ]

    def find_missing_substrings(names: list[bytes]) -> list[list]:
        return [[local_segmenter.missing(name.decode()) for name in names]]

    def find_override(name: str, frequencies: Mapping[str, float]) -> list[str] | None:
        if frequencies and (
            words := local_segmenter.search(name, frequencies)
        ) != local_segmenter.split(name):
            return words
        return None

    def segment_batch(names: list[bytes], frequencies: list[dict]) -> list[list]:
        return [list(map(find_override, map(bytes.decode, names), frequencies))]

    with (
        staged(
            with_batch_columns(
                _distinct_urls(urls, url_column), extract_url_names, keys_schema, "url"
            )
        ) as url_keys,
        staged(url_keys.select(F.explode("keys").alias("name")).distinct()) as names,
    ):
        substrings = with_batch_columns(
            names,
            find_missing_substrings,
            keys_schema,
            "name",
            slice_bytes=_NAME_SLICE_BYTES,
        )
        frequencies = _build_lookup(substrings, "name", segmenter.rare)
        splits = _with_lookups(
            names, segment_batch, "words array<string>", "name", frequencies
        )
        with staged(splits.dropna()) as overrides:
            return _build_lookup(url_keys, "url", overrides)


def _rare_ratios_lookup(
    urls: DataFrame, model: UrlModel, splits: DataFrame | None, url_column: str
) -> DataFrame | None:
    """Build a per-URL lookup of the likelihood ratios of rare words."""
    if model.rare is None:
        return None
    local_segmenter = replace(model.segmenter, rare=None)
    evidence = model.evidence

    def find_missing_words(addresses: list[bytes], splits: list[dict]) -> list[list]:
        url_words = (
            host + path
            for _, _, host, path in _tokenize_urls(addresses, splits, local_segmenter)
        )
        return [
            [[word for word in words if word not in evidence] for words in url_words]
        ]

    addresses = _distinct_urls(urls, url_column)
    url_keys = _with_lookups(
        addresses, find_missing_words, "keys array<string>", "url", splits
    )
    return _build_lookup(url_keys, "url", model.rare)


def _distinct_urls(urls: DataFrame, url_column: str) -> DataFrame:
    return urls.select(to_utf8(url_column).cast("string").alias("url")).distinct()


def _digest(text_column: str) -> Column:
    """Hash a text to a fixed-size join key, so that exploded rows do not repeat a long text."""
    return F.unhex(F.sha2(to_utf8(text_column), 256))


def _build_lookup(df: DataFrame, text_column: str, table: DataFrame) -> DataFrame:
    """Return the digest of each distinct text with a map of its ``keys`` found in ``table``."""
    keys = df.select(_digest(text_column).alias("digest"), "keys")
    with staged(
        keys.select("digest", F.explode(F.array_distinct("keys")).alias("key"))
    ) as pairs:
        matches = pairs.join(table.toDF("key", "value"), "key").groupBy("digest")
        entries = F.map_from_entries(F.collect_list(F.struct("key", "value")))
        return materialize(matches.agg(entries.alias("entries")))


def _with_lookups(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    text_column: str,
    *lookups: DataFrame | None,
) -> DataFrame:
    """Like :func:`with_batch_columns`, but ``compute`` also gets a dict per lookup and text."""
    join_key, *names = (f"lookup_{uuid.uuid4().hex}" for _ in range(len(lookups) + 1))
    tables = {
        name: lookup.toDF(join_key, name)
        for name, lookup in zip(names, lookups)
        if lookup is not None
    }
    if tables:
        merged = reduce(
            lambda left, right: left.join(right, join_key, "full"), tables.values()
        )
        df = df.join(
            prepare_for_skew_join(merged),
            _digest(text_column) == F.col(join_key),
            "left",
        )

    def compute_batch(texts: list[bytes], *map_columns: list) -> Sequence:
        return compute(
            texts,
            *([dict(entries or ()) for entries in column] for column in map_columns),
        )

    maps = (
        F.col(name) if name in tables else F.lit(None).cast("string") for name in names
    )
    return with_batch_columns(df, compute_batch, schema, text_column, *maps).drop(
        join_key, *names
    )


def _tokenize_urls(
    addresses: list[bytes], splits: list[dict], segmenter: Segmenter
) -> list[tuple]:
    """Return each URL's host, path, host words and path words; ``splits`` override ``segmenter``."""
    cached_split = cache(segmenter.split)

    def tokenize(part: str, overrides: dict) -> list[str]:
        return [
            word
            for name in _extract_names(part)
            for word in overrides.get(name) or cached_split(name)
        ]

    return [
        (host, path, tokenize(host, overrides), tokenize(path, overrides))
        for (host, path), overrides in zip(map(_parse_host_and_path, addresses), splits)
    ]


def _parse_host_and_path(address: bytes) -> tuple[str, str]:
    host, path = (
        match.groups() if (match := _URL_PATTERN.search(address)) else (b"", b"")
    )
    return host.lower().decode(errors="replace"), path.decode(errors="replace")


def _extract_names(part: str) -> list[str]:
    return _LETTERS.findall(unquote(part).lower())
