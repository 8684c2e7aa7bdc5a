"""Read and write the landing folder, which holds one UTF-8 file per feed response.

Files are named ``<delivery id>_<UTC capture time>_<ingestion id>.json``, for example
``17_20250201T030000.000000Z_run-42.json``. In the ingestion id, bytes other than letters, digits,
dots, dashes and underscores are escaped as ``~`` and two hex digits. The capture time is parsed
from the file name because using the load time would give a whole backfill the same timestamp.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import INGESTION_TS
from forecourt.functions.times import EPOCH
from forecourt.sources.files import Folder

# Unlike the text source, binaryFile opens a file only if the content column is selected.
FILE_SOURCE = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "pathGlobFilter": "*.json",
}

_FILE_NAME_PATTERN = r"^(-?\d+)_(\d{8}T\d{6}\.\d{6}Z)_([\w.~-]*)\.json$"


def file_name(delivery_id: int, ingestion_id: str, captured_at: datetime) -> str:
    """Return the landing file name for a document. ``captured_at`` must be timezone-aware."""
    escaped_id = re.sub(
        rb"[^\w.-]", lambda match: b"~%02X" % match[0][0], ingestion_id.encode()
    )
    return f"{delivery_id}_{captured_at.astimezone(UTC):%Y%m%dT%H%M%S.%f}Z_{escaped_id.decode()}.json"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty ``.json`` file in ``folder`` as one document."""
    return files_to_documents(spark.read.load(folder, **FILE_SOURCE))


def files_to_documents(files_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of whole files to documents.

    A file with a malformed name is kept, with the name as its ingestion id and a null capture
    time, so that ingestion logs it as an error.
    """
    name = F.col("_metadata.file_name")
    delivery_id_text, ts_text, escaped_id = (
        F.regexp_extract(name, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    ingestion_id = F.when(
        ts_text != "", F.try_url_decode(F.translate(escaped_id, "~", "%"))
    )
    return files_df.select(
        delivery_id_text.try_cast("long").alias("delivery_id"),
        F.coalesce(ingestion_id, name).alias("ingestion_id"),
        F.try_to_timestamp(ts_text, F.lit("yyyyMMdd'T'HHmmss.SSSSSSX")).alias(
            INGESTION_TS
        ),
        F.col("_metadata.file_path").alias("source_url"),
        F.col("content").cast("string").alias("body"),
    )


def write_landing_folder(documents_df: DataFrame, folder: str) -> int:
    """Write non-empty documents to ``folder`` (e.g. to replay an archive) and return their count.

    Files are written on the executors. Each is renamed into place once complete and existing
    files are skipped, so task retries are idempotent.
    """
    hadoop_uri = Folder(documents_df.sparkSession, folder).uri
    uri = quote(re.sub("^s3a:", "s3:", hadoop_uri), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        file_system.create_dir(path)
        for batch in batches:
            for delivery_id, ingestion_id, micros, body in zip(
                *batch.columns, strict=True
            ):
                captured_at = EPOCH + timedelta(microseconds=micros.as_py())
                name = file_name(delivery_id.as_py(), ingestion_id.as_py(), captured_at)
                if file_system.get_file_info(f"{path}/{name}").is_file:
                    continue
                temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    non_empty_df = documents_df.filter(F.col("body") != "").select(
        "delivery_id",
        "ingestion_id",
        F.unix_micros(INGESTION_TS).alias("micros"),
        "body",
    )
    return (
        non_empty_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
