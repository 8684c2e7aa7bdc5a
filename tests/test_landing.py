"""Tests for the landing folder, using synthetic documents and file names."""

from datetime import timedelta, timezone

from forecourt.jobs.ingest import ingest_folder
from forecourt.sources.landing import (
    file_name,
    read_landing_folder,
    write_landing_folder,
)
from forecourt.sources.tables import FEED_DOCUMENTS
from tests.support import at, body, create_df, settings, to_sorted_tuples


def test_file_name_uses_utc_timestamp_and_escaped_id():
    local_ts = at(3, microseconds=7).astimezone(timezone(timedelta(hours=2)))
    assert (
        file_name(17, "run-42/b", local_ts)
        == "17_20250110T030000.000007Z_run-42~2Fb.json"
    )


def test_documents_round_trip_through_landing_folder(spark, tmp_path):
    ids = [
        "plain",
        "",
        "a_b_c",
        "../up",
        "a space+plus",
        "100%~7E",
        "ñ\U0001f600",
        "*{[?:",
        "x\n",
    ]
    bodies = ["{}", "line 1\r\nline 2\n", "\N{BYTE ORDER MARK}{}", "\U0001f600", " "]
    expected = [
        (
            index - 1,
            ingestion_id,
            at(index, microseconds=index),
            bodies[index % len(bodies)],
        )
        for index, ingestion_id in enumerate(ids)
    ]
    rows = [(*row[:3], None, row[3]) for row in expected]
    rows += [(20, "null", at(), None, None), (21, "empty", at(), None, "")]
    landing_dir = tmp_path / "landing zone"

    assert write_landing_folder(
        create_df(spark, FEED_DOCUMENTS, rows), str(landing_dir)
    ) == len(expected)
    assert sorted(path.read_bytes() for path in landing_dir.iterdir()) == sorted(
        row[3].encode() for row in expected
    )
    assert (
        to_sorted_tuples(
            read_landing_folder(spark, str(landing_dir)).drop("source_url")
        )
        == expected
    )


def test_invalid_file_name_is_logged_once_without_blocking_ingest(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in (
        file_name(1, "good", at()),
        "stray.json",
        "2_20251340T000000.000000Z_x.json",
    ):
        (landing_dir / name).write_text(body())
    (landing_dir / "notes.txt").write_text("not a document")

    first_run, second_run = (
        ingest_folder(spark, str(landing_dir), str(tmp_path / "tables"))
        for _ in range(2)
    )
    assert to_sorted_tuples(
        first_run.log.written().select("ingestion_id", "status")
    ) == [
        ("good", "SUCCESS"),
        ("stray.json", "ERROR"),
        ("x", "ERROR"),
    ]
    assert second_run.log.written().isEmpty()


def test_already_logged_file_is_not_reread(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "tables")
    landing_dir.mkdir()
    (landing_dir / file_name(1, "large", at())).write_text(body(*range(1000)))
    ingest_folder(spark, str(landing_dir), root)
    (landing_dir / file_name(2, "small", at())).write_text(body())
    # With this limit, reading the first file's content would raise an error.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        captures_df = ingest_folder(spark, str(landing_dir), root).captures.written()
    assert to_sorted_tuples(captures_df.select("ingestion_id")) == [("small",)]
