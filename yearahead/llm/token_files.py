"""Compressed on-disk storage for token ids, with random access to individual documents.

A corpus folder contains:

* ``dictionary``: the Zstandard dictionary shared by all documents,
* ``data/*.ids.zst``: a JSON header with the dictionary's SHA-256 and an offset index, each in a
  skippable frame, then one frame per document with its token ids as little-endian integers,
* ``manifest``: one Parquet row per file, with its document id range and starting token offset.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    from_json,
    lit,
    substring,
    substring_index,
    xxhash64,
)

from yearahead.llm.arrays import to_binary_array, lengths_to_offsets, iter_chunks
from yearahead.llm.frames import (
    bounded_sample,
    cache_per_worker,
    limit_arrow_batch_size,
)
from yearahead.llm.tokenizer import CHUNK_BYTES, BatchEncoder, read_tokenizer
from yearahead.llm.zstd_files import (
    FILE_BYTES,
    SKIPPABLE_HEADER_BYTES,
    create_compressor,
    create_decompressor,
    read_files,
    build_skippable_frame,
    train_dictionary,
    write_files,
)
from yearahead.operators.ranking import with_running_total
from yearahead.session import broadcast_if_small, materialize, task_count
from yearahead.sources import filesystem

EXTENSION = ".ids.zst"

_HEADER_BYTES = 512
_INDEX_START = _HEADER_BYTES + 2 * SKIPPABLE_HEADER_BYTES
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<u4"),
        ("offset", "<u4"),
        ("size", "<u4"),
    ]
)
_MANIFEST_SCHEMA = (
    "task int, number int, first_id long, last_id long, n_docs long, n_tokens long"
)
_SAMPLE_CHARS = 4096
_BATCH_TOKENS = 2 << 20


def _token_dtype(encoder: BatchEncoder) -> str:
    return "<u2" if encoder.max_id < 2**16 else "<u4"


def _encode_token_arrays(encoder: BatchEncoder, texts: pa.Array) -> list[np.ndarray]:
    token_ids, offsets = encoder.encode(texts)
    return np.split(token_ids.astype(_token_dtype(encoder)), offsets[1:])[:-1]


def _build_token_file(
    documents: list[tuple[int | None, int, bytes]], header: dict
) -> pa.RecordBatch:
    """Serialize ``(doc_id, n_tokens, frame)`` tuples into a single token file."""
    doc_ids, n_tokens, frames = zip(*documents)
    index = np.zeros(len(frames), _INDEX_ENTRY_DTYPE)
    index["doc_id"] = [doc_id or 0 for doc_id in doc_ids]
    index["has_id"] = [doc_id is not None for doc_id in doc_ids]
    index["n_tokens"], index["size"] = n_tokens, [len(frame) for frame in frames]
    index["offset"] = (
        _INDEX_START + index.nbytes + lengths_to_offsets(index["size"])[:-1]
    )
    non_null_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    id_range = {"first_id": non_null_ids[0], "last_id": non_null_ids[-1]}
    header = header | id_range | {"n_docs": len(frames), "n_tokens": sum(n_tokens)}
    preamble = [json.dumps(header).encode().ljust(_HEADER_BYTES), index.tobytes()]
    return pa.record_batch(
        {"content": [b"".join([*map(build_skippable_frame, preamble), *frames])]}
    )


def _parse_and_validate_header(content: bytes | memoryview, dictionary: bytes) -> dict:
    header = json.loads(bytes(content[SKIPPABLE_HEADER_BYTES:][:_HEADER_BYTES]))
    if header["dictionary"] != hashlib.sha256(dictionary).hexdigest():
        raise ValueError("the file was written with another dictionary")
    return header


def _read_data_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_files(spark, f"{folder}/data", EXTENSION)
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _write_manifest(spark: SparkSession, folder: str) -> None:
    header = substring("content", SKIPPABLE_HEADER_BYTES + 1, _HEADER_BYTES).cast(
        "string"
    )
    files = _read_data_files(spark, folder).withColumn(
        "header", from_json(header, _MANIFEST_SCHEMA)
    )
    files = materialize(files.select("file", "header.*"))
    manifest = with_running_total(files, [], ["task", "number"], col("n_tokens"))
    manifest.withColumnRenamed("before", "start").write.parquet(f"{folder}/manifest")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    file_bytes: int = FILE_BYTES,
    dictionary_docs: int = 1000,
    level: int = 1,
) -> None:
    """Tokenize ``(doc_id, text)`` rows and write them to a new ``folder`` in ascending id order.

    Every document ends with ``end_id``, so a null or empty text yields only that token. Documents
    are never truncated. The dictionary is trained on at most ``dictionary_docs`` documents. Null
    ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text.
    Empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    prefixes = docs.withColumn("text", substring("text", 1, _SAMPLE_CHARS))
    sample = [
        row.text
        for row in bounded_sample(prefixes, dictionary_docs, "doc_id").collect()
    ]
    token_arrays = _encode_token_arrays(
        BatchEncoder(tokenizer_json, end_id), pa.array(sample, pa.string())
    )
    dictionary = train_dictionary(token_ids.tobytes() for token_ids in token_arrays)
    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(spark, BatchEncoder, tokenizer_json, end_id)

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = create_compressor(dictionary, level)
        documents = []
        n_bytes = 0
        header = {
            "dictionary": hashlib.sha256(dictionary).hexdigest(),
            "id_type": _token_dtype(get_encoder()),
            "task": TaskContext.get().partitionId(),
            "number": 0,
        }
        for batch in iter_chunks(batches, CHUNK_BYTES, "text"):
            doc_ids = batch["doc_id"].to_pylist()
            for doc_id, token_ids in zip(
                doc_ids, _encode_token_arrays(get_encoder(), batch["text"])
            ):
                documents.append(
                    (doc_id, len(token_ids), frame := compressor.compress(token_ids))
                )
                n_bytes += len(frame) + _INDEX_ENTRY_DTYPE.itemsize
                if n_bytes >= file_bytes:
                    yield _build_token_file(documents, header)
                    documents, n_bytes = [], 0
                    header["number"] += 1
        if documents:
            yield _build_token_file(documents, header)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = docs.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_files(
        sorted_docs.mapInArrow(build_files, "content binary"),
        f"{folder}/data",
        EXTENSION,
    )
    filesystem.write_bytes(spark, f"{folder}/dictionary", dictionary)
    _write_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A mismatched dictionary or a corrupt frame raises an error.
    """
    dictionary = filesystem.read_bytes(spark, f"{folder}/dictionary")

    def decode_file(content: memoryview, token_offset: int) -> Iterator[pa.RecordBatch]:
        header = _parse_and_validate_header(content, dictionary)
        decompressor = create_decompressor(dictionary)
        index = np.frombuffer(
            content, _INDEX_ENTRY_DTYPE, header["n_docs"], _INDEX_START
        )
        batch_numbers = lengths_to_offsets(index["n_tokens"])[:-1] // _BATCH_TOKENS
        for entries in np.split(index, np.flatnonzero(np.diff(batch_numbers)) + 1):
            frames = (
                content[pos : pos + size]
                for pos, size in entries[["offset", "size"]].tolist()
            )
            token_ids = np.frombuffer(
                b"".join(map(decompressor.decompress, frames)), header["id_type"]
            )
            offsets = lengths_to_offsets(entries["n_tokens"])
            if len(token_ids) != offsets[-1]:
                raise ValueError("the index does not match the frames")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids.astype("<u4"), offsets),
                }
            )
            token_offset += len(token_ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from decode_file(memoryview(content.as_buffer()), start)

    start_offsets = broadcast_if_small(
        spark.read.parquet(f"{folder}/manifest").select("file", "start")
    )
    files = _read_data_files(spark, folder).join(start_offsets, "file")
    return files.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int]:
    """Return the token ids of the first ``doc_id`` match, reading only one index and one frame."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    in_id_range = lit(doc_id).between(col("first_id"), col("last_id"))
    if manifest_row := manifest.filter(in_id_range).orderBy("start").first():
        path = f"{folder}/data/{manifest_row.file}"
        dictionary = filesystem.read_bytes(spark, f"{folder}/dictionary")
        preamble = filesystem.read_bytes(
            spark,
            path,
            0,
            _INDEX_START + manifest_row.n_docs * _INDEX_ENTRY_DTYPE.itemsize,
        )
        id_type = _parse_and_validate_header(preamble, dictionary)["id_type"]
        index = np.frombuffer(preamble, _INDEX_ENTRY_DTYPE, offset=_INDEX_START)
        if len(entries := index[index["has_id"] & (index["doc_id"] == doc_id)]):
            frame = filesystem.read_bytes(
                spark, path, *entries[["offset", "size"]][0].tolist()
            )
            return np.frombuffer(
                create_decompressor(dictionary).decompress(frame), id_type
            ).tolist()
    raise KeyError(f"{folder} has no document {doc_id}")
