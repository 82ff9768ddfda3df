import random
import re
from itertools import combinations

import pytest
import xxhash

from pawledger.llm.corpus import read_table
from pawledger.llm.plans import near_copies
from pawledger.llm.simhash import (
    drop_near_duplicates,
    index_masks,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from pawledger.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_tuples


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    id_fingerprint_pairs = [
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] is not None
    ]
    return [
        (
            row[0],
            f"{fingerprint:016x}",
            min(
                (
                    doc_id
                    for doc_id, other in id_fingerprint_pairs
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_sample_groups_match_all_pairs_comparison(spark, sample_dir):
    assert to_multiset(near_copies(spark, sample_dir)) == to_multiset(
        reference_duplicate_groups(stored(sample_dir, "documents"))
    )


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_index_mask_excludes_all_differing_bytes(distance):
    masks = index_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            all(mask >> 8 * position & 0xFF == 0 for position in differing_bytes)
            for mask in masks
        )
    assert distance != 3 or len(masks) == 14


@pytest.mark.parametrize("distance, list_limit", [(3, 1024), (3, 16), (1, 4), (5, 128)])
def test_oversized_posting_lists_preserve_connected_components(
    spark, distance, list_limit
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 9))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = create_literal_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_tuples(find_spanning_edges(fingerprints_df, distance, list_limit))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text("original", 4000)
    rows = [
        (5, text),
        (3, text.upper()),
        (None, text),
        (9, f"{text} more"),
        (7, generate_text("other", 4000)),
        (7, "short"),
    ]
    assert to_multiset(
        collect_tuples(drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
    ) == to_multiset([rows[1], *rows[4:]])


def test_dropping_few_duplicates_does_not_shuffle_text(spark, sample_dir):
    deduplicated_df = drop_near_duplicates(read_table(spark, sample_dir, "documents"))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    representative_ids = {
        (component,)
        for _, _, component in reference_duplicate_groups(
            stored(sample_dir, "documents")
        )
    }
    assert to_multiset(collect_tuples(deduplicated_df, "doc_id")) == to_multiset(
        representative_ids
    )


def test_edge_case_rows(spark):
    assert to_multiset(
        find_near_duplicate_groups(make_edge_case_documents(spark))
    ) == to_multiset(reference_duplicate_groups(EDGE_CASE_ROWS))
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 9)}
    assert to_multiset(
        drop_near_duplicates(make_edge_case_documents(spark))
    ) == to_multiset(add_conflicting_columns(documents(spark, expected_rows)))


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
