"""Tests for credential scanning. All keys, passwords, names and addresses are fake."""

import random
import re
from hashlib import sha256

import pytest

from forecourt.llm.credentials import find_credentials, redact_credentials
from forecourt.llm.queries import credential_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    add_conflicting_columns,
    write_corpus,
)

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "MadeUpKey0/ForTheTests+1234567890abcdEFG"
HEX = "0123456789abcdef"


def find_high_confidence_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assignment_regex, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    )
    spans = [
        (kind, *match.span(group), match.start())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_regexes(spark):
    fragments = [
        *"token= PassWord: apikey to\u212aen \" ' = : AKIA é 😀 x 0a1b ZZ9".split(),
        *" \n",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices([*fragments, ACCESS_KEY_ID, HEX], k=30))
            for _ in range(300)
        ),
        'token=secret="swallowed-by-the-failed-match"',
        "token=elevenchars token=twelve_chars token==elevenchars",
        f"é {HEX} user=ab " * 5_000,
    ]
    rows_by_id = collect_by_id(find_credentials(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        high_confidence = [
            finding for finding in rows_by_id[doc_id]["findings"] if finding["strong"]
        ]
        spans = [
            (f["kind"], f["start"], f["end"], f["label_start"]) for f in high_confidence
        ]
        assert spans == find_high_confidence_spans(text), text


def test_report_lists_full_matches_and_hashes_high_confidence_spans(spark, tmp_path):
    cases = {
        None: ((0, 0, 0), "", ""),
        f'😀 token = "{HEX}" {ACCESS_KEY_ID}': (
            (1, 1, 1),
            "assign:2:27,hex:11:27,access:29:49",
            "",
        ),
        f"{HEX} user=ada": ((0, 0, 1), "hex:0:16", ",identifier:17:25"),
    }
    rows = credential_findings(
        spark, write_corpus(tmp_path, documents=enumerate(cases))
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (
            doc_id,
            *counts,
            sha256(high_confidence.encode()).hexdigest(),
            high_confidence + low_confidence,
        )
        for doc_id, (counts, high_confidence, low_confidence) in enumerate(
            cases.values()
        )
    ]


@pytest.mark.parametrize(
    ("options", "far_apart"), [({"reach": 256}, []), ({}, ["ada", "hunter2"])]
)
def test_low_confidence_matches_require_nearby_counterpart_in_same_scope(
    spark, options, far_apart
):
    cases = {
        "pwd=hunter2": [],
        f"see {SECRET_KEY}": [],
        "user=ada host=db.example.net": [],
        "pwd=hunter2 passphrase=another": [],
        "user=ada\npwd=hunter2": ["ada", "hunter2"],
        'Server="db.example";Pwd="hunter2"': ["db.example", "hunter2"],
        "user=ada\n \npwd=hunter2": [],
        "user=ada\n[other]\npwd=hunter2": [],
        f"user=ada{' ' * 252}pwd=hunter2": ["ada", "hunter2"],
        f"user=ada{' ' * 253}pwd=hunter2": far_apart,
        "[db]\nuser=ada\n"
        + "retry=3\n" * 1_000
        + "pwd=hunter2\n[other]\nuser=bob": far_apart,
        f"😀 {ACCESS_KEY_ID}, {SECRET_KEY}": [ACCESS_KEY_ID, SECRET_KEY],
        "token=made-up-value at https://a.example/x": [
            "made-up-value",
            "https://a.example/x",
        ],
        "db://ada:hunter2@db.example": ["db://ada:hunter2@db.example", "hunter2"],
        f"https://example.net/{SECRET_KEY}": [],
    }
    rows_by_id = collect_by_id(find_credentials(documents(spark, cases), **options))
    for doc_id, (text, expected) in enumerate(cases.items()):
        findings = rows_by_id[doc_id]["findings"]
        assert [text[f["start"] : f["end"]] for f in findings] == expected, text
        assert all(finding["linked"] for finding in findings)


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, f"user=ada {ACCESS_KEY_ID}"),
        (1, "pwd=hunter2"),
        (None, HEX),
        (None, HEX),
    ]
    result = find_credentials(
        add_conflicting_columns(create_df(spark, "documents", rows), "row", "findings")
    )
    assert sorted(len(row.findings) for row in result.collect()) == [0, 1, 1, 1]


def test_redaction_replaces_merged_spans_and_preserves_other_data(spark):
    cases = {
        f'é😀 token = "{HEX}" and {ACCESS_KEY_ID}{HEX}!': 'é😀 token = "[REDACTED]" and [REDACTED]!',
        HEX: "[REDACTED]",
        "pwd=hunter2": "pwd=hunter2",
        "user=ada pwd=hünter2 ü": "user=[REDACTED] pwd=[REDACTED] ü",
        f"é {HEX} " * 5_000: "é [REDACTED] " * 5_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = add_conflicting_columns(documents(spark, cases), "row", "document", "gaps")
    result = redact_credentials(docs.union(docs))
    assert result.columns == docs.columns and not re.search(
        "Python|Arrow", get_physical_plan(result)
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == [
        text for text in cases.values() for _ in range(2)
    ]
    assert {row[5:] for row in rows} == {("extra",) * 3}


def test_detects_and_redacts_url_credentials_of_any_length(spark):
    # These logins are fake test data.
    logins = [
        ("__token__", "pypi-" + "x" * 995),
        ("ü" * 1_000, "hunter2"),
        ("ada", "a:b"),
    ]
    texts = [f"é https://{user}:{password}@a.example " * 2 for user, password in logins]
    docs = documents(spark, texts)
    rows_by_id = collect_by_id(find_credentials(docs))
    for doc_id, (text, (_, password)) in enumerate(zip(texts, logins)):
        findings = [
            f for f in rows_by_id[doc_id]["findings"] if f["kind"] == "url_password"
        ]
        assert [text[f["start"] : f["end"]] for f in findings] == [password] * 2
        assert [text[f["label_start"] : f["start"]] for f in findings] == [":"] * 2
    assert {row.text for row in redact_credentials(docs).collect()} == {
        "é [REDACTED] " * 2
    }
