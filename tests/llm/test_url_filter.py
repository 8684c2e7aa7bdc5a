"""Tests for URL rules, host segmentation and naive Bayes. All hosts are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm.queries import URL_RULES
from forecourt.llm.url_filter import (
    Rule,
    Segmenter,
    UrlModel,
    filter_urls,
    fit_segmenter,
    fit_url_model,
    has_unwanted_host_word,
)
from tests.llm.corpus import (
    documents,
    create_df,
    get_physical_plan,
    add_conflicting_columns,
)

NEUTRAL_MODEL = UrlModel(Segmenter({}), 0.0, {})


def create_urls_df(spark, urls):
    pages_df = create_df(spark, "pages", [(None, url) for url in urls])
    return add_conflicting_columns(
        pages_df, "host", "word", "count", "blocked", "verdict"
    )


@given(
    st.text("abc", max_size=9),
    st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(1, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def cost(word):
        return min(costs.get(word, math.inf), 12 + 3 * len(word))

    def min_cost(suffix):
        split_points = range(1, len(suffix) + 1)
        return min(
            (cost(suffix[:n]) + min_cost(suffix[n:]) for n in split_points), default=0
        )

    segments = Segmenter(costs).split(name)
    assert "".join(segments) == name and sum(map(cost, segments)) == min_cost(name)


def test_segmenter_uses_corpus_vocabulary(spark):
    segmenter = fit_segmenter(
        documents(spark, ["Country roads, country alphabets.", None])
    )
    assert segmenter.split("countryroads") == ["country", "roads"]
    assert segmenter.split("alphabets") == ["alphabets"]
    assert segmenter.split("freecasinoqzvbets") == ["free", "casino", "qzv", "bets"]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://É.Example.ORG/es/A?b#c": (
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/19\n": (
            "example.org",
            "/en/19\n",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://a.com?to=y://b.com/de/": ("a.com", "", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "net/", "block"),
        f"http://{'a' * 20_000}.com/fr/": (
            f"{'a' * 20_000}.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
    }
    rules = [*URL_RULES, Rule("allow", "net", "/"), Rule("block", "net", "/")]
    result_df = filter_urls(create_urls_df(spark, cases), NEUTRAL_MODEL, rules)
    assert [(r.host, r.path, r.rule, r.verdict) for r in result_df.collect()] == list(
        cases.values()
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_naive_bayes_learns_words_cooccurring_with_blocklisted_words(spark):
    clean_urls = [
        f"http://{a}{b}.com/news"
        for a in ("my", "the", "city")
        for b in ("garden", "library")
    ]
    spam_urls = [
        f"http://lucky{word}bonus.com/win" for word in ("casino", "poker", "slots")
    ]
    train_df = create_urls_df(
        spark, [*clean_urls, *spam_urls, *[spam_urls[0]] * 500, None, ""]
    )
    model = fit_url_model(
        train_df, has_unwanted_host_word(), fit_segmenter(documents(spark, []))
    )
    assert model.prior == pytest.approx(math.log(3 / 6))
    test_urls = [
        "http://luckybonus.com/",
        "http://qzv.com/luckywin",
        "http://qzv.com/",
        clean_urls[0],
        None,
    ]
    test_urls.append("http://luckycasino.org/")
    verdicts = [
        row.verdict
        for row in filter_urls(
            create_urls_df(spark, test_urls), model, URL_RULES
        ).collect()
    ]
    assert verdicts == ["block", "block", "allow", "allow", "allow", "allow"]


def test_single_class_training_returns_neutral_model(spark):
    assert (
        fit_url_model(
            create_urls_df(spark, ["http://a.com"]), F.lit(True), Segmenter({})
        )
        == NEUTRAL_MODEL
    )


@pytest.mark.parametrize("max_words", [0, 2])
def test_in_memory_vocabulary_limit_does_not_change_classification(spark, max_words):
    clean_urls = [f"http://garden{n}.com/news" for n in range(12)]
    spam_urls = [f"http://qzv.{word}.com/" for word in ("casino", "poker", "slots")]
    suspect_url = "http://qzv.com/"
    train_df = create_urls_df(spark, [*clean_urls, *spam_urls, suspect_url])
    test_df = create_urls_df(
        spark,
        [
            suspect_url,
            suspect_url,
            "http://qzv.com/qzv/unheard",
            clean_urls[0],
            None,
            "",
        ],
    )
    segmenter = fit_segmenter(documents(spark, []))

    def fit_and_classify(**options):
        model = fit_url_model(train_df, has_unwanted_host_word(), segmenter, **options)
        return sorted(filter_urls(test_df, model).collect(), key=str)

    rows = fit_and_classify(max_words=max_words)
    assert [row.verdict for row in rows if row.url == suspect_url] == ["block", "block"]
    assert rows == fit_and_classify()


def test_in_memory_vocabulary_limit_does_not_change_segmentation(spark):
    corpus_df = documents(
        spark, ["the " * 40 + "alpha bets " * 2 + "alphabets café casino"]
    )
    clean_url = "http://alphabets.com/caféalphabets"
    pages_df = create_urls_df(
        spark,
        [clean_url, clean_url, "http://alphacasino.com/", "http://qzv.com/café", None],
    )

    def fit_and_classify(**options):
        segmenter = fit_segmenter(corpus_df, **options)
        assert segmenter.split("alphabets") == ["alphabets"]
        assert segmenter.costs["alpha"] == -math.log(2 / 47)
        assert segmenter.costs["casino"] == -math.log(1 / 47)
        model = fit_url_model(pages_df, has_unwanted_host_word(), segmenter, **options)
        return sorted(filter_urls(pages_df, model).collect(), key=str)

    rows = fit_and_classify(max_words=3)
    expected = ("allow", ["alphabets", "com", "café", "alphabets"])
    assert [(row.verdict, row.words) for row in rows if row.url == clean_url] == [
        expected
    ] * 2
    assert rows == fit_and_classify()
