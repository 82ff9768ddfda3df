"""Near-duplicate detection with SimHash, using an inverted index on the fingerprints' positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions.
Candidate pairs from the index are first filtered on this minimum number of matching bytes, then
verified by their exact Hamming distance.

The posting list for a single byte holds 1/256 of the corpus, so lists are intersected before generating
pairs: each index key covers four byte positions, with enough combinations that every pair meeting the
minimum shares a list. Lists that are still too long are intersected further. Neither step loses recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    format_string,
    isnull,
    lit,
    struct,
    to_json,
)

from pawledger.llm.batches import limit_batch_bytes, iter_chunk_slices
from pawledger.llm.corpus import wrap_rows_in_struct, row_key, sanitize_text
from pawledger.llm.joins import salted_left_join
from pawledger.operators.components import connected_components
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.operators.skew import with_group_aggregates
from pawledger.session import materialize_to_parquet

HASH_SEED = 42
FINGERPRINT_BYTES = 8

_KEY_BYTES = 4
_HASHES_PER_CHUNK = 1 << 15
_POSTINGS_PER_CHUNK = 1 << 13


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingle hashes.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. Text shorter than one shingle
    is treated as a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    Null and empty texts have fingerprint zero and are matched like any other. Rows with a null id still connect
    their neighbours; ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved, extra columns are ignored, and empty input returns an empty result. Memory use is about
    60 bytes per word of the current document.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    labelled_df = with_group_aggregates(
        grouped_df, "group", "key", F.min("key.doc_id").alias("component_id")
    )
    return labelled_df.select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, even if it has exact duplicates.

    The input is joined only against keys with rows to drop. If Spark can broadcast those keys, only the text of
    exact duplicates is shuffled; otherwise each text is shuffled once. Null, empty and long texts are handled
    as in :func:`find_near_duplicate_groups`, and extra columns may have any names.
    """
    key_counts_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", "key")
        .count()
    )
    nulls_last_key = struct(isnull("key.doc_id"), "key")
    canonical_keys_df = (
        key_counts_df.groupBy("group")
        .agg(F.min(nulls_last_key)["key"].alias("key"))
        .select("key", lit(True).alias("stays"))
    )
    duplicate_keys_df = materialize_to_parquet(
        key_counts_df.join(canonical_keys_df, "key", "left")
        .filter("stays IS NULL OR count > 1")
        .select("key", "stays")
    )

    keyed_df = wrap_rows_in_struct(docs, key=row_key())
    repeated_keys_df = duplicate_keys_df.filter("stays")
    unique_df = keyed_df.join(duplicate_keys_df, "key", "anti").select("row.*")
    if repeated_keys_df.isEmpty():
        return unique_df
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
    )
    deduplicated_df = (
        keyed_df.join(repeated_keys_df, "key", "semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, list_limit: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all near ``fingerprint`` pairs.

    Fingerprints are deduplicated before indexing. A posting list longer than ``list_limit`` is re-indexed under
    ``max_distance + 1`` refined masks that cover disjoint parts of its unmasked bits, so a near pair must match
    on at least one. This always terminates, because ``k`` unmasked bits allow only ``2 ** k`` fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES or list_limit < 2**max_distance:
        raise ValueError(
            f"max_distance must be below {FINGERPRINT_BYTES}, and list_limit at least 2 ** max_distance"
        )
    masks = array(*(lit(mask).cast("long") for mask in index_masks(max_distance)))
    postings_df = materialize_to_parquet(
        fingerprints.select("fingerprint").distinct()
    ).withColumn("mask", explode(masks))
    posting_list_dfs = []
    while True:
        keyed_df = postings_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        list_sizes_df = materialize_to_parquet(
            keyed_df.groupBy("mask", "bits").count().filter("count > 1")
        )
        candidates_df = keyed_df.join(list_sizes_df, ["mask", "bits"])
        is_oversized = col("count") > list_limit
        posting_list_dfs.append(
            candidates_df.filter(~is_oversized)
            .groupBy("mask", "bits")
            .agg(collect_list("fingerprint").alias("list"))
        )

        # Safe to collect: masks depend only on the parameters, so their number does not grow with the corpus.
        masks_to_refine = (
            list_sizes_df.filter(is_oversized).agg(collect_set("mask")).first()[0]
        )
        if not masks_to_refine:
            posting_lists_df = union_by_name(posting_list_dfs).select("list")
            return posting_lists_df.mapInArrow(
                partial(_link_posting_lists, max_distance=max_distance),
                "one long, other long",
            )
        refinements = [
            (mask, refined_mask)
            for mask in masks_to_refine
            for refined_mask in _refine_masks(mask, max_distance)
        ]
        refinements_df = broadcast(
            create_literal_df(
                fingerprints.sparkSession, "mask long, narrower long", refinements
            )
        )
        refined_df = (
            candidates_df.filter(is_oversized)
            .join(refinements_df, "mask")
            .select("fingerprint", "narrower")
        )
        postings_df = materialize_to_parquet(
            refined_df.toDF("fingerprint", "mask").distinct()
        )


def index_masks(max_distance: int) -> list[int]:
    """Return bitmasks of byte positions such that any ``8 - max_distance`` positions contain at least one mask."""
    min_matching_bytes = FINGERPRINT_BYTES - max_distance
    uncovered = [
        set(positions)
        for positions in combinations(range(FINGERPRINT_BYTES), min_matching_bytes)
    ]
    candidate_keys = [
        set(positions)
        for positions in combinations(
            range(FINGERPRINT_BYTES), min(_KEY_BYTES, min_matching_bytes)
        )
    ]
    masks = []
    while uncovered:
        best_key = max(
            candidate_keys,
            key=lambda key: sum(key <= positions for positions in uncovered),
        )
        uncovered = [positions for positions in uncovered if not best_key <= positions]
        masks.append(
            _to_signed_int64(sum(0xFF << 8 * position for position in best_key))
        )
    return masks


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, the smallest fingerprint in its component."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    limit_batch_bytes(docs.sparkSession)
    fingerprint_col = fingerprint_udf(sanitize_text().cast("binary")).alias(
        "fingerprint"
    )
    fingerprints_df = materialize_to_parquet(
        docs.select(row_key().alias("key"), fingerprint_col)
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    joined_df = salted_left_join(fingerprints_df, components_df, "fingerprint", "key")
    return materialize_to_parquet(
        joined_df.select(
            "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
        )
    )


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    unmasked_bits = [bit for bit in range(8 * FINGERPRINT_BYTES) if not mask >> bit & 1]
    blocks = np.array_split(unmasked_bits, max_distance + 1)
    return [
        _to_signed_int64(mask | sum(1 << bit for bit in block.tolist()))
        for block in blocks
    ]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["list"].offsets.to_numpy()
        for chunk in iter_chunk_slices(offsets, _POSTINGS_PER_CHUNK):
            posting_lists = batch["list"][chunk]
            fingerprints = posting_lists.flatten().to_numpy()
            lengths = posting_lists.value_lengths().to_numpy()
            nodes, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _iter_near_pairs(
                fingerprints.view(np.uint64), lengths, max_distance
            ):
                roots = _union_components(roots, node_ids[left], node_ids[right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )


def _iter_near_pairs(
    fingerprints: np.ndarray, lengths: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near pairs within each of the flattened posting lists, one index gap at a time."""
    list_ends = np.repeat(np.cumsum(lengths), lengths)
    indices = np.arange(len(fingerprints))
    for gap in range(1, lengths.max()):
        indices = indices[indices + gap < list_ends[indices]]
        diff_bits = fingerprints[indices] ^ fingerprints[indices + gap]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= FINGERPRINT_BYTES - max_distance)
        matches = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield matches, matches + gap


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        edge_roots = roots[left[is_unmerged]], roots[right[is_unmerged]]
        roots[np.maximum(*edge_roots)] = np.minimum(*edge_roots)
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
