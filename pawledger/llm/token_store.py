"""Store a corpus as token ids in shard files that can be queried without decoding.

A store is a folder containing ``shards/*.wm`` and a Parquet ``manifest`` that lists each shard with the corpus
position of its first token. A shard file is :data:`MAGIC` followed by one checksummed Zstandard frame holding,
in little-endian order: the document, token and bit plane counts (int64), one :data:`ENTRY_DTYPE` record per
document, and the bit planes of a :class:`~pawledger.llm.wavelet.WaveletMatrix`.

Each task attempt uses unique file names and the manifest is written last, so a lost executor leaves
at most some orphaned files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from pawledger.llm.batches import (
    lengths_to_offsets,
    limit_batch_bytes,
    iter_chunk_slices,
    texts_to_buffer,
)
from pawledger.llm.corpus import doc_id, sanitize_text
from pawledger.llm.joins import join_side_table
from pawledger.llm.prefix_sums import with_prefix_sums
from pawledger.llm.task_files import create_file, open_file, resolve_new_folder
from pawledger.llm.tokenizing import TextEncoder
from pawledger.llm.wavelet import WaveletMatrix
from pawledger.session import materialize_to_parquet
from pawledger.sources.files import HadoopFileSystem

MAGIC = b"WAVELET1"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("n_tokens", "<i8")])
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TEXT_CHUNK_BYTES = 1 << 19
_ID_CHUNK_SIZE = 1 << 18
_SHARDS_PER_TASK = 4
_POSITION_BUCKET_BITS = 22
_LOOKUP_SALTS = 8


class Shard(NamedTuple):
    """The contents of one shard file."""

    entries: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def read(cls, path: str) -> Shard:
        with open_file(path) as source:
            if source.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{path} is not a token shard")
            payload = zstandard.decompress(source.read())
        header = np.frombuffer(payload, "<i8", 3)
        num_documents, num_tokens, num_planes = header.tolist()
        entries = np.frombuffer(payload, ENTRY_DTYPE, num_documents, header.nbytes)
        planes = np.frombuffer(payload, np.uint8, offset=header.nbytes + entries.nbytes)
        return cls(entries, WaveletMatrix(planes.reshape(num_planes, -1), num_tokens))

    def write(self, path: str) -> None:
        header = np.array(
            [len(self.entries), self.matrix.size, len(self.matrix.packed)], "<i8"
        )
        buffers = [header, self.entries, *self.matrix.packed]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True).compressobj(
            sum(buffer.nbytes for buffer in buffers)
        )
        with create_file(path) as sink:
            sink.write(MAGIC)
            for buffer in buffers:
                sink.write(compressor.compress(buffer))
            sink.write(compressor.flush())

    def doc_ids(self) -> pa.Array:
        return pa.array(self.entries["doc_id"], mask=self.entries["has_id"] == 0)

    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.entries["n_tokens"])


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = 2,
    shard_tokens: int = 1 << 24,
) -> TokenStore:
    """Tokenize each document in full, append ``eos_token_id`` and write the shards in ascending ``doc_id`` order.

    Null text is treated as empty and produces only the EOS token. Rows with a null id come first, and rows with
    duplicate ids are all stored, in a deterministic order. Empty input produces a store with no shards. A shard
    holds whole documents and is flushed once it reaches ``shard_tokens`` tokens. ``tokenizer_file`` is a
    definition for the ``tokenizers`` library and defaults to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    folder = resolve_new_folder(spark, folder)
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = _encode_batches(
            batches, tokenizer_broadcast.value, eos_token_id
        )
        for shard_index, shard in enumerate(_pack_shards(encoded_chunks, shard_tokens)):
            partition_id = TaskContext.get().partitionId()
            file_name = (
                f"shards/{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.wm"
            )
            shard.write(f"{folder}/{file_name}")
            manifest_row = {
                "part": partition_id,
                "serial": shard_index,
                "file": file_name,
                "n_documents": len(shard.entries),
            }
            yield pa.RecordBatch.from_pylist(
                [manifest_row | {"n_tokens": shard.matrix.size}]
            )

    sort_cols = ("doc_id", xxhash64("text"))
    sorted_df = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df = sorted_df.withColumn("text", sanitize_text())
    shards_df = sorted_df.mapInArrow(
        write_partition,
        "part long, serial long, file string, n_documents long, n_tokens long",
    )
    manifest_df = with_prefix_sums(
        materialize_to_parquet(shards_df), ["part", "serial"], {"start": "n_tokens"}
    )
    manifest_df.select("file", "start", "n_tokens", "n_documents").write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_state: dict, eos_token_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document entries and token ids for each chunk of documents."""
    for batch in batches:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its encoding cache.
        if "encoder" not in tokenizer_state:
            tokenizer_state["encoder"] = TextEncoder(tokenizer_state["definition"])
        for chunk in iter_chunk_slices(
            texts_to_buffer(batch["text"])[1], _TEXT_CHUNK_BYTES
        ):
            token_ids, offsets = tokenizer_state["encoder"].encode(batch["text"][chunk])
            entries = np.empty(len(offsets) - 1, ENTRY_DTYPE)
            entries["doc_id"] = batch["doc_id"][chunk].fill_null(0)
            entries["has_id"] = batch["doc_id"][chunk].is_valid()
            entries["n_tokens"] = np.diff(offsets) + 1
            token_dtype = np.promote_types(
                token_ids.dtype, np.min_scalar_type(eos_token_id)
            )
            yield entries, np.insert(
                token_ids.astype(token_dtype, copy=False), offsets[1:], eos_token_id
            )


def _pack_shards(
    encoded_chunks: Iterator[tuple[np.ndarray, ...]], shard_tokens: int
) -> Iterator[Shard]:
    buffer, remaining_capacity = [], shard_tokens

    def flush_shard() -> Shard:
        entries, token_ids = (np.concatenate(arrays) for arrays in zip(*buffer))
        buffer.clear()
        return Shard(entries, WaveletMatrix.of(token_ids))

    for entries, token_ids in encoded_chunks:
        while len(entries):
            end_offsets = np.cumsum(entries["n_tokens"])
            last_doc = min(
                np.searchsorted(end_offsets, remaining_capacity), len(end_offsets) - 1
            )
            buffer.append((entries[: last_doc + 1], token_ids[: end_offsets[last_doc]]))
            entries, token_ids, remaining_capacity = (
                entries[last_doc + 1 :],
                token_ids[end_offsets[last_doc] :],
                remaining_capacity - end_offsets[last_doc],
            )
            if remaining_capacity <= 0:
                yield flush_shard()
                remaining_capacity = shard_tokens
    if buffer:
        yield flush_shard()


class TokenStore:
    """Reader for the output of :func:`write_token_store`. Positions are 0-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = HadoopFileSystem(spark, str(folder)).absolute(str(folder))
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's token ``ids`` and ``start`` position."""

        def decode_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            offsets = shard.bounds()
            doc_ids = shard.doc_ids()
            for chunk in iter_chunk_slices(offsets, _ID_CHUNK_SIZE):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                token_lists = pa.ListArray.from_arrays(
                    chunk_offsets - chunk_offsets[0],
                    token_ids[chunk_offsets[0] : chunk_offsets[-1]].astype(np.int32),
                )
                yield {
                    "doc_id": doc_ids[chunk],
                    "start": shard_start + chunk_offsets[:-1],
                    "ids": token_lists,
                }

        return self._from_shards(
            self.manifest, decode_documents, "doc_id long, start long, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids as little-endian uint32."""

        def compute_checksums(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            offsets = shard.bounds()
            crcs = [
                zlib.crc32(token_ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets.tolist())
            ]
            doc_columns = {
                "doc_id": shard.doc_ids(),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield doc_columns | {"ids_crc32": crcs}

        return self._from_shards(
            self.manifest,
            compute_checksums,
            "doc_id long, start long, n_tokens long, ids_crc32 long",
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` found in positions ``[start, end)``, using rank queries."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_counts = [
                shard.matrix.count(token, start - shard_start, end - shard_start)
                for token in tokens
            ]
            yield {
                "token": pa.array(tokens, pa.int32()),
                "occurrences": pa.array(token_counts, pa.int64()),
            }

        shards_df = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        counts_df = self._from_shards(
            shards_df, count_tokens, "token int, occurrences long"
        ).filter("occurrences > 0")
        return counts_df.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token with its ``doc_id`` and in-document ``offset``, using select queries."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = shard.bounds()
            doc_ids = shard.doc_ids()
            num_occurrences = shard.matrix.count(token, 0, shard.matrix.size)
            for chunk_start in range(0, num_occurrences, _ID_CHUNK_SIZE):
                positions = shard.matrix.select(
                    token,
                    np.arange(
                        chunk_start, min(chunk_start + _ID_CHUNK_SIZE, num_occurrences)
                    ),
                )
                doc_indices = np.searchsorted(offsets, positions, "right") - 1
                yield {
                    "position": shard_start + positions,
                    "doc_id": doc_ids.take(doc_indices),
                    "offset": positions - offsets[doc_indices],
                }

        return self._from_shards(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, using access queries. Drops out-of-range positions."""
        folder = self.folder

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_file, shard = None, None
            for batch in batches:
                for file in batch["file"].unique().to_pylist():
                    if file != current_file:
                        current_file = file
                        shard = Shard.read(f"{folder}/{file}")
                    file_batch = batch.filter(pc.equal(batch["file"], file))
                    tokens = shard.matrix.access(
                        file_batch["position"].to_numpy()
                        - file_batch["start"].to_numpy()
                    )
                    yield pa.record_batch(
                        {
                            "position": file_batch["position"],
                            "token": tokens.astype(np.int32),
                        }
                    )

        last_position = col("start") + col("n_tokens") - 1
        position_buckets = sequence(
            shiftright("start", _POSITION_BUCKET_BITS),
            shiftright(last_position, _POSITION_BUCKET_BITS),
        )
        distinct_positions_df = positions.select(
            col("position").cast("long")
        ).distinct()
        joined_df = join_side_table(
            distinct_positions_df.withColumn(
                "stretch", shiftright("position", _POSITION_BUCKET_BITS)
            ),
            self.manifest.withColumn("stretch", explode(position_buckets)),
            "stretch",
            "position",
        ).filter(col("position").between(col("start"), last_position))
        partitioned_df = joined_df.repartition(
            "file", col("position") % _LOOKUP_SALTS
        ).sortWithinPartitions("file")
        return partitioned_df.mapInArrow(lookup_tokens, "position long, token int")

    def _from_shards(
        self,
        shards_df: DataFrame,
        func: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard in ``shards_df`` and return the rows. Each task loads one shard at a time."""
        folder = self.folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for manifest_row in batch.to_pylist():
                    yield from map(
                        pa.record_batch,
                        func(
                            Shard.read(f"{folder}/{manifest_row['file']}"),
                            manifest_row["start"],
                        ),
                    )

        num_tasks = max(
            shards_df.sparkSession.sparkContext.defaultParallelism,
            shards_df.count() // _SHARDS_PER_TASK,
        )
        return (
            shards_df.select("file", "start")
            .repartition(num_tasks)
            .mapInArrow(read_partition, schema)
        )
