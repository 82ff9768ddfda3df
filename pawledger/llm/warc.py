"""Write pages as WARC 1.1 archives (ISO 28500) and read archives back as hashed byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from pawledger.llm.batches import limit_batch_bytes, strings
from pawledger.llm.corpus import sanitize_text
from pawledger.llm.task_files import create_file, open_file, resolve_new_folder
from pawledger.session import materialize_to_parquet
from pawledger.sources.files import HadoopFileSystem

RECORD_END = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_BLOCK_BYTES = 1 << 20
# Large enough to detect a record start and hold most headers. Longer headers take additional reads.
_PREFIX_BYTES = 1 << 11
_ROWS_PER_BATCH = 4096
_RANGE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return a manifest of its ``.warc.gz`` files.

    Each row, including duplicates, becomes a resource record in its own gzip member. Null HTML gives an empty body,
    and a page without a URL is identified by its id. Archives roll over once they reach ``archive_bytes``.
    The write needs no shuffle and is idempotent: a retried task writes the same bytes to the same file names.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    folder = resolve_new_folder(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(strings, batch.columns)) for batch in batches
        )
        for file_index, first_row in enumerate(rows):
            name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            size = 0
            with create_file(f"{folder}/{name}") as archive:
                for count, (page_id, url, html) in enumerate(
                    chain([first_row], rows), 1
                ):
                    record = _build_record(
                        url or f"urn:page:{page_id}",
                        html.encode(),
                        date,
                        f"{name}:{size}",
                    )
                    size += archive.write(
                        zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)
                    )
                    if size >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"archive": name, "n_records": count, "n_bytes": size}]
            )

    columns = ("page_id", "url", "html")
    sorted_df = (
        pages.select(*columns)
        .sortWithinPartitions(*columns)
        .select(*(sanitize_text(c).alias(c) for c in columns))
    )
    sorted_df.mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def compute_record_digests(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Split every ``.warc`` and ``.warc.gz`` file under a folder at record starts and compute each range's SHA-256.

    Rows have ``archive``, ``offset``, ``length``, ``record_id``, ``target_uri`` and ``digest``. Record starts are
    detected from the bytes at that offset alone, so tasks can each read ``split_bytes`` of a large archive and
    corruption does not hide later records: every byte of a file belongs to exactly one range. A start marker
    embedded in an uncompressed record is skipped, provided that the record's declared length is correct.
    """
    root = HadoopFileSystem(spark, str(folder)).absolute(str(folder))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            ranges = _ranges(
                split["path"], split["begin"], split["begin"] + split_bytes
            )
            archive_field = {"archive": split["path"].removeprefix(f"{root}/")}
            while rows := [
                archive_field | record_range
                for record_range in islice(ranges, _ROWS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(rows, _RANGE_SCHEMA)

    files = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    split_offsets = sequence(
        lit(0).cast("long"), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits = files.select("path", explode(split_offsets).alias("begin"))
    is_large_uncompressed = ~col("path").endswith(".gz") & (col("length") > split_bytes)
    total_bytes, num_large_uncompressed = files.agg(
        zeroifnull(F.sum("length")), count_if(is_large_uncompressed)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, _BLOCK_BYTES),
    )
    ranges = splits.repartition(num_partitions).mapInArrow(
        scan_splits,
        "archive string, offset long, length long, record_id string, target_uri string, digest string",
    )
    return (
        _drop_nested_ranges(materialize_to_parquet(ranges), split_bytes)
        if num_large_uncompressed
        else ranges
    )


def is_valid_record(path: str, offset: int, length: int) -> bool:
    """Check that a byte range is exactly one record with valid checksums and the declared length."""
    try:
        chunks = _iter_range_chunks(path, offset, length)
        header, _, body_prefix = _read_through_header(chunks).partition(RECORD_END)
        fields = _parse_header_fields(header)
        algorithm, _, expected_digest = fields.get(
            "warc-block-digest", "sha256:"
        ).partition(":")
        hasher, remaining, trailer = (
            hashlib.new(algorithm),
            int(fields["content-length"]),
            b"",
        )
        for chunk in chain([body_prefix], chunks):
            hasher.update(chunk[:remaining])
            trailer, remaining = (trailer + chunk[remaining:])[
                : len(RECORD_END) + 1
            ], max(remaining - len(chunk), 0)
    except (zlib.error, KeyError, ValueError):
        return False
    accepted_digests = (
        "",
        hasher.hexdigest(),
        base64.b32encode(hasher.digest()).decode().lower().rstrip("="),
    )
    return (
        trailer == RECORD_END
        and expected_digest.lower().rstrip("=") in accepted_digests
    )


def _drop_nested_ranges(ranges: DataFrame, split_bytes: int) -> DataFrame:
    """Drop false-positive ranges found by tasks whose split begins inside another record."""
    end = col("offset") + col("length")
    first_split, last_split = (
        call_function("div", position, lit(split_bytes))
        for position in (col("offset"), end - 1)
    )
    overlapped_split = explode(sequence(first_split + 1, last_split)).alias("split")
    overlaps_df = ranges.filter(last_split > first_split).select(
        "archive", overlapped_split, end.alias("taken_until")
    )
    coverage_df = overlaps_df.groupBy("archive", "split").agg(
        F.max("taken_until").alias("taken_until")
    )
    joined_df = ranges.withColumn("split", first_split).join(
        coverage_df, ["archive", "split"], "left"
    )
    return joined_df.filter(col("offset") >= zeroifnull("taken_until")).select(
        *ranges.columns
    )


def _read_through_header(chunks: Iterator[bytes]) -> bytes:
    """Read and concatenate a record's chunks until they contain the complete header."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if RECORD_END in buffer[-len(chunk) - len(RECORD_END) :]:
            break
    return bytes(buffer)


def _read_header(path: str, offset: int, file_size: int, prefix: bytes) -> bytes:
    """Return the full header of the record starting with ``prefix``, or the readable part if it is corrupt."""
    if prefix and RECORD_END not in prefix:
        try:
            prefix = _read_through_header(
                _iter_range_chunks(path, offset, file_size - offset, _PREFIX_BYTES)
            )
        except (zlib.error, ValueError):
            return prefix
    return prefix.partition(RECORD_END)[0]


def _find_verified_end(source: pa.NativeFile, offset: int, header: bytes) -> int:
    """Return an uncompressed record's end offset if its declared length leads to the next record or EOF, else 0."""
    length = _parse_header_fields(header).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return 0
    end = offset + len(header) + int(length) + 2 * len(RECORD_END)
    boundary_bytes = (
        source.read_at(32, end - len(RECORD_END)) if end <= source.size() else b""
    )
    is_eof_or_next_record = boundary_bytes == RECORD_END or _RECORD_START.match(
        boundary_bytes, len(RECORD_END)
    )
    return end if boundary_bytes.startswith(RECORD_END) and is_eof_or_next_record else 0


def _build_record(url: str, body: bytes, date: str, location: str) -> bytes:
    digest = hashlib.sha256(body).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest} {location}').urn}>",
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + RECORD_END + body + RECORD_END


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name."""
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _find_record_starts(block: bytes, compressed: bool) -> dict[int, bytes]:
    """Map the offset of each record start in a block to the record's first bytes."""
    starts = {}
    for marker in (_MEMBER_START if compressed else _RECORD_START).finditer(block):
        prefix = block[marker.start() : marker.start() + _PREFIX_BYTES]
        try:
            prefix = (
                zlib.decompressobj(_GZIP_WBITS).decompress(prefix, _PREFIX_BYTES)
                if compressed
                else prefix
            )
        except zlib.error:
            prefix = _decompress_readable_prefix(prefix)
        if marker.start() < _BLOCK_BYTES and _RECORD_START.match(prefix):
            starts[marker.start()] = prefix
    return starts


def _decompress_readable_prefix(member: bytes) -> bytes:
    """Decompress the start of a corrupt gzip member, stopping at the first error."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    for pos in range(0, len(member), 8):
        try:
            prefix += decompressor.decompress(member[pos : pos + 8])
        except zlib.error:
            break
    return prefix[:_PREFIX_BYTES]


def _ranges(path: str, begin: int, end: int) -> Iterator[dict]:
    """Yield the ranges that start in ``[begin, end)``. The last one extends to the next record start or EOF."""
    current_range = None
    hasher = hashlib.sha256()
    compressed = path.endswith(".gz")
    skip_until = 0
    with open_file(path) as source:
        for block_offset in range(begin, source.size(), _BLOCK_BYTES):
            if current_range is None and block_offset >= end:
                return
            block, hashed_until = (
                source.read_at(_BLOCK_BYTES + _PREFIX_BYTES, block_offset),
                0,
            )
            for pos, prefix in (
                ({} if block_offset else {0: b""})
                | _find_record_starts(block, compressed)
            ).items():
                if block_offset + pos < skip_until:
                    continue
                if current_range:
                    hasher.update(block[hashed_until:pos])
                    yield current_range | {
                        "length": block_offset + pos - current_range["offset"],
                        "digest": hasher.hexdigest(),
                    }
                if block_offset + pos >= end:
                    return
                header = _read_header(path, block_offset + pos, source.size(), prefix)
                skip_until = (
                    0
                    if compressed
                    else _find_verified_end(source, block_offset + pos, header)
                )
                fields, hasher, hashed_until = (
                    _parse_header_fields(header),
                    hashlib.sha256(),
                    pos,
                )
                identifiers = {
                    "record_id": fields.get("warc-record-id"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                current_range = {"offset": block_offset + pos} | identifiers
            hasher.update(block[hashed_until:_BLOCK_BYTES])
        if current_range:
            yield current_range | {
                "length": source.size() - current_range["offset"],
                "digest": hasher.hexdigest(),
            }


def _iter_range_chunks(
    path: str, offset: int, length: int, chunk_bytes: int = _BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield a byte range in chunks, decompressing it if the archive is gzipped."""
    with open_file(path) as source:
        end = offset + length
        blocks = (
            source.read_at(min(chunk_bytes, end - pos), pos)
            for pos in range(offset, end, chunk_bytes)
        )
        if not path.endswith(".gz"):
            yield from blocks
            return
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        for block in blocks:
            while block and not decompressor.unused_data:
                yield decompressor.decompress(block, chunk_bytes)
                block = decompressor.unconsumed_tail
        if decompressor.unused_data or not decompressor.eof:
            raise ValueError("The range is not exactly one gzip member")
