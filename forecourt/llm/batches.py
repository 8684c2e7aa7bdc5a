"""Applies vectorized functions to a text column in batches of a few megabytes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.llm.arrays import slice_by_budget

# Bounds worker memory, since intermediate arrays can be up to 100 times the size of the text.
SLICE_BYTES = 1 << 20


def text_or_empty(text: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries; a text longer than ``slice_bytes`` gets its own slice."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    text: str | Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns with the same names.

    ``batch_fn`` receives a non-empty list of UTF-8 texts and a list for each of ``extra_columns``.
    It returns one sequence of values per output column. Only those inputs leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in text_slices(columns[0], slice_bytes):
            results = batch_fn(*(column[row_slice].to_pylist() for column in columns))
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Nondeterministic, so Catalyst does not copy the UDF into a later filter and run it twice.
    batch_udf = F.arrow_udf(compute_batch, result_type).asNondeterministic()
    struct_column = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(struct_column, batch_udf(to_utf8(text), *extra_columns))
        .withColumns({name: F.col(struct_column)[name] for name in result_type.names})
        .drop(struct_column)
    )
