"""Read and write multi-frame Zstandard files on any storage that Spark supports."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearahead.session import map_concurrently
from yearahead.sources import filesystem

FILE_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10

# RFC 8878 skippable frames: the first of the 16 magic numbers, and the header size.
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
SKIPPABLE_HEADER_BYTES = 8
_RUN_LENGTH_BLOCK = 1


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_FRAME_MAGIC) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def split_frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield ``(magic, frame)`` pairs without decompressing. Raise ``ValueError`` if malformed."""

    def read_uint(offset: int, size: int) -> int:
        if offset + size > len(data):
            raise ValueError("the file ends within a frame")
        return int.from_bytes(data[offset : offset + size], "little")

    start = 0
    while start < len(data):
        magic = read_uint(start, 4)
        if magic & ~0xF == SKIPPABLE_FRAME_MAGIC:
            end = start + SKIPPABLE_HEADER_BYTES + read_uint(start + 4, 4)
        elif magic == zstandard.MAGIC_NUMBER:
            end = start + zstandard.frame_header_size(data[start:])
            block_header = 0
            while not block_header & 1:
                block_header = read_uint(end, 3)
                end += 3 + (
                    1
                    if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK
                    else block_header >> 3
                )
            end += 4 * zstandard.get_frame_parameters(data[start:]).has_checksum
        else:
            raise ValueError("no Zstandard frame starts here")
        if end > len(data):
            raise ValueError("the file ends within a frame")
        yield magic, data[start:end]
        start = end


def train_dictionary(samples: Iterable[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a compression dictionary on ``samples``. Return empty bytes if there are too few."""
    samples = list(samples)
    size = min(size, max(1024, sum(map(len, samples)) // 10))
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes frames with checksums."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def create_decompressor(dictionary: bytes = b"") -> zstandard.ZstdDecompressor:
    """Create a decompressor for frames written with :func:`create_compressor`."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdDecompressor(compression_dict)


def write_files(files_df: DataFrame, output_dir: str, extension: str) -> None:
    """Write each row's binary ``content`` to a separate file in the new directory ``output_dir``.

    Spark's text writer passes bytes through unchanged and commits only one attempt of each task.
    Its mandatory line separator is set to an empty skippable frame, so the files stay valid.
    """
    spark = files_df.sparkSession
    line_sep = build_skippable_frame(b"").decode("ascii")
    writer = files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=line_sep)

    def replace_extension(path: str) -> None:
        filesystem.rename(spark, path, path.removesuffix(".txt") + extension)

    map_concurrently(
        spark, replace_extension, filesystem.glob_paths(spark, output_dir, "part-*.txt")
    )


def read_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read non-empty files with ``extension`` as ``(path, content)`` rows, up to 2 GB per file."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{extension}")
    return reader.load(path).filter("length > 0").select("path", "content")
