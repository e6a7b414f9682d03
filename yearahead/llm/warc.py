"""Read and write ``.warc.zst`` web archives: a shared dictionary, then one frame per record."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yearahead.llm.frames import bounded_sample
from yearahead.llm.warc_records import format_record, parse_record
from yearahead.llm.zstd_files import (
    FILE_BYTES,
    SKIPPABLE_HEADER_BYTES,
    create_compressor,
    create_decompressor,
    read_files,
    build_skippable_frame,
    split_frames,
    train_dictionary,
    write_files,
)
from yearahead.operators.joins import skew_aware_left_join

EXTENSION = ".warc.zst"
# Magic number that the format reserves for the dictionary frame.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SAMPLE_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, or null if it is the row's own."""
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    joined = skew_aware_left_join(
        pages, duplicates, "digest", weight="n_pages", spread="page_id"
    )
    return joined.select("page_id", "url", "payload", nullif("original", "page_id"))


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = FILE_BYTES,
    dictionary_pages: int = 1000,
    level: int = 3,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to archives in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored and the others become revisit records. The dictionary is trained on at most
    ``dictionary_pages`` pages.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Whitespace
    in URLs is percent-encoded. A page with a null id can be a revisit but never a revisit's target.
    Duplicate rows produce duplicate records, and empty input produces none. Other columns are
    ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    prefixes = (
        substring(name, 1, _SAMPLE_BYTES).alias(name) for name in ("url", "payload")
    )
    sample = bounded_sample(
        pages.select("page_id", *prefixes), dictionary_pages, "page_id"
    )
    dictionary = train_dictionary(
        format_record(*page, None, date) for page in sample.collect()
    )
    dictionary_frame = (
        build_skippable_frame(dictionary, DICTIONARY_FRAME_MAGIC) if dictionary else b""
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = create_compressor(dictionary, level)
        archive = bytearray(dictionary_frame)
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                archive += compressor.compress(format_record(*page, date))
                if len(archive) >= archive_bytes:
                    yield pa.record_batch({"content": [archive]})
                    archive = bytearray(dictionary_frame)
        if len(archive) > len(dictionary_frame):
            yield pa.record_batch({"content": [archive]})

    records = _with_revisit_references(pages, min_revisit_bytes)
    write_files(records.mapInArrow(build_archives, "content binary"), folder, EXTENSION)


def _load_dictionary(frame: memoryview) -> bytes:
    """Extract the dictionary from its skippable frame, decompressing it if needed."""
    content = bytes(frame[SKIPPABLE_HEADER_BYTES:])
    if content.startswith(zstandard.FRAME_HEADER):
        return create_decompressor().decompressobj().decompress(content)
    return content


def _iter_records(archive: memoryview) -> Iterator[tuple[dict, int]]:
    """Yield each parsed record and its uncompressed size, or an error row if it is corrupt."""
    decompressor, offset = create_decompressor(), 0
    try:
        for magic, frame in split_frames(archive):
            if magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = create_decompressor(_load_dictionary(frame))
            elif magic == zstandard.MAGIC_NUMBER:
                try:
                    record = decompressor.decompressobj().decompress(frame)
                    yield {"offset": offset, **parse_record(record)}, len(record)
                except (ValueError, zstandard.ZstdError) as error:
                    yield {"offset": offset, "problem": str(error)}, len(frame)
            offset += len(frame)
    except (ValueError, zstandard.ZstdError) as error:
        yield {"offset": offset, "problem": f"unreadable from here on: {error}"}, 0


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives at ``path`` as one row per record, including its headers and payload.

    Checksums, mandatory headers, lengths and digests are validated. An invalid record raises an
    error. With ``strict=False`` it instead yields a row with only ``archive``, ``offset`` and
    ``problem`` set, and reading resumes at the next frame if one can be located. A revisit record
    has no ``payload`` but reports its size and digest. Each task holds its compressed archives and
    a few megabytes of records in memory.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record, size in _iter_records(memoryview(content.as_buffer())):
                    if strict and "problem" in record:
                        raise ValueError(
                            f"{name}, byte {record['offset']}: {record['problem']}"
                        )
                    rows.append({"archive": name, **record})
                    n_bytes += size
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return read_files(spark, path, EXTENSION).mapInArrow(
        parse_archives, from_arrow_schema(_RECORDS_SCHEMA)
    )
