"""Test document metrics against a Python reference and host filtering on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.host_rules import METRIC_COLUMNS, apply_host_rules, fit_beta_prior
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    prose,
    add_conflicting_columns,
    words,
)


def reference_text_metrics(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "A ",
        "é# ",
        "\n",
        "\r\n",
        " ",
        "<😀>\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
        *[prose(1)] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "host", "n_words", "rate")
    actual = collect_by_id(apply_host_rules(docs))
    for doc_id, text in enumerate(texts):
        row, expected = actual[doc_id], reference_text_metrics(text)
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row["base_failed"] == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert row["kept"] == (not row["base_failed"])


def test_drops_high_failure_rate_host_only_with_sufficient_sample_size(spark):
    hosts = {f"fine{n}": (30, n % 5) for n in range(30)}
    hosts |= {"farm": (8, 32), "unlucky": (1, 2), None: (3, 30)}
    rows = [
        (None, text, None, host)
        for host, (n_passed, n_failed) in hosts.items()
        for text in [prose(1)] * n_passed + ["too short"] * n_failed
    ]
    result = apply_host_rules(create_df(spark, "documents", rows)).collect()
    assert len(result) == len(rows)
    kept_counts = Counter(row.host for row in result if row.kept)
    assert kept_counts == {
        host: n_passed for host, (n_passed, _) in hosts.items() if host != "farm"
    }


def test_keeps_all_hosts_when_failure_rate_is_uniform(spark):
    rows = [(n, prose(n) if n < 20 else "", None, f"host{n % 4}") for n in range(100)]
    assert (
        apply_host_rules(create_df(spark, "documents", rows)).filter("kept").count()
        == 20
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    hosts = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(3, 9, 4000)).tolist()
    )
    prior = fit_beta_prior(
        spark.createDataFrame(list(hosts), "documents long, failures long")
    )
    assert prior == pytest.approx((0.25, 12), rel=0.1)
