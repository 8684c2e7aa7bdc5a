"""Helpers for building small test corpora. All texts, hosts and labels are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = ("ka", "lo", "mi", "ter", "on", "sa", "vé", "ru", "ß", "ni", "do", "pe")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÀÉ İ K\u00a0no\u2003break \x1c \x85 \x00 😀 終",
    "x" * 70_000,
    "again " * 20_000,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, length=60, syllables=SYLLABLES):
    """Generate random sentences with ``length`` words in total."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = (" ".join(tokens[i : i + 9]) for i in range(0, length, 9))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))


def table(name, rows):
    """Build an Arrow table from tuples in column order, filling missing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows))


def documents(spark, texts):
    """Create a DataFrame with one document per text and IDs starting at zero."""
    return create_df(spark, "documents", enumerate(texts))


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_corpus(folder, **rows_by_table):
    """Write all four corpus tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
