"""Read and write WARC files on any Spark-supported file system."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from daybook.llm.warc.records import BLANK_LINE, split_records

_BATCH_BYTES = 2**21
_GZIP_MAGIC = b"\x1f\x8b"
# Every record contains this byte, so splitting on it never yields a chunk larger than a record.
_DELIMITER = b"\r"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its source `file` URI.

    Files named `*.gz` are streamed by a single task and have no size limit. Other files are loaded
    into memory whole and must be under 2 GB. They are not splittable, because a record boundary is
    indistinguishable from a WARC header embedded in a payload. A corrupt file fails the job, and
    an empty file yields no records.
    """
    file_path = col("_metadata.file_path").alias("file")
    is_streamed = col("_metadata.file_name").endswith(".gz")
    # Spark's text reader decompresses incrementally and preserves the raw bytes.
    text_df = spark.read.text(path, lineSep=_DELIMITER.decode()).where(is_streamed)
    binary_df = spark.read.format("binaryFile").load(path).where(~is_streamed)
    chunks_df = text_df.select(file_path, col("value").cast("binary").alias("content"))
    return chunks_df.union(binary_df.select(file_path, "content")).mapInArrow(
        _split_files, "file string, record binary"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values as WARC, one file per task. The path must not already exist.

    `gzip` compresses each file as a whole, which allows sequential reads but not random access.
    """
    record = col("record")
    # Spark's text writer preserves the raw bytes and appends the record terminator itself.
    unterminated = record.substr(lit(1), octet_length(record) - len(BLANK_LINE))
    records_df.where(record.isNotNull()).select(unterminated.cast("string")).write.text(
        path, compression=compression, lineSep=BLANK_LINE.decode()
    )


class _ReassembledFile(io.RawIOBase):
    """A readable stream over a file's chunks that restores the delimiter between them."""

    def __init__(self, chunks: Iterator[pa.Buffer]):
        self._current = pa.BufferReader(next(chunks))
        self._coming = (part for chunk in chunks for part in (_DELIMITER, chunk))

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while not (bytes_read := self._current.readinto(target)):
            if (part := next(self._coming, None)) is None:
                break
            self._current = pa.BufferReader(part)
        return bytes_read


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in _join_file_chunks(batch))
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for records in _iter_record_batches(
            path, (content for _, content in file_chunks)
        ):
            yield pa.record_batch({"file": [path] * len(records), "record": records})


def _join_file_chunks(batch: pa.RecordBatch) -> Iterable[tuple[str, pa.Buffer]]:
    """Concatenate a batch's chunks into one buffer per file."""
    files = pc.run_end_encode(batch["file"])
    offsets = pa.array([0, *files.run_ends.to_pylist()], pa.int32())
    contents = batch["content"]
    if len(files.values) < len(contents):
        delimiter = pa.scalar(_DELIMITER, contents.type)
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, contents), delimiter
        )
    return zip(files.values.to_pylist(), (content.as_buffer() for content in contents))


def _iter_record_batches(
    path: str, chunks: Iterator[pa.Buffer]
) -> Iterator[list[bytes]]:
    stream = io.BufferedReader(_ReassembledFile(chunks))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    batch, batch_bytes = [], 0
    try:
        for record in split_records(stream):
            batch.append(record)
            if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is broken: {error}") from error
    if batch:
        yield batch
