"""Tests for Merkle manifests. All documents and tampering are synthetic."""

import pytest

from pawledger.llm.manifest import Manifest, write_manifest
from pawledger.llm.plans import document_manifest, verification_report
from tests.llm.plain_manifest import (
    digest,
    compute_leaf_hash,
    reference_verify_proof,
    reference_manifest,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    stored,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

# Sizes straddle the boundaries of full sibling groups and subtrees. The names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {None: 17, "": 1, "b": 16, "～": 256, "\U0001f415": 257, "hot": 4097} | {
    f"s{n}": 2 for n in range(11)
}
ROWS = [
    (7919 * n % 10_007, f"Text {n}", "en", source, n)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]


def listed(proofs):
    return to_multiset(
        (*row[:4], repr([tuple(step) for step in row[4]])) for row in proofs
    )


@pytest.mark.parametrize(
    "levels_apart, levels", [(1, [0, 1, 2, 3, 4]), (2, [0, 2, 4]), (3, [0, 3, 6])]
)
def test_proofs_rebuilt_from_checkpoints_match_full_tree_proofs(
    spark, tmp_path, levels_apart, levels
):
    write_manifest(
        documents(spark, ROWS), tmp_path / "manifest", levels_apart=levels_apart
    )
    manifest, (root, entries) = Manifest(
        spark, tmp_path / "manifest"
    ), reference_manifest(ROWS)
    assert sorted(path.name for path in (tmp_path / "manifest/rows").iterdir()) == [
        f"level-{n}" for n in levels
    ]
    assert manifest.root == root
    assert listed(manifest.proofs().collect()) == listed(entries)
    assert set(collect_tuples(manifest.subroots())) == {
        (entry[1], entry[3]) for entry in entries
    }


def test_proofs_for_selected_sample_documents_match_reference(spark, sample_dir):
    manifest, (root, entries) = document_manifest(
        spark, sample_dir
    ), reference_manifest(stored(sample_dir, "documents"))
    proofs = manifest.proofs(documents(spark, [(5,), (5,), (900,), (-1,)])).collect()
    assert manifest.root == root and listed(proofs) == listed(
        entry for entry in entries if entry[0] in (5, 900)
    )


def test_verifies_edge_case_rows_and_rejects_tampered_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (8, "Another text under the same id", "en", "web", 1)]
    manifest = write_manifest(
        add_conflicting_columns(documents(spark, rows)), tmp_path / "manifest"
    )
    tampered_rows = [
        (1, "", "en", "web", None),
        (2, "", None, "", 0),
        (4, "one", "en", "web", 3),
        (None, "-", "en", "", 1),
    ]
    root, entries = reference_manifest(rows)

    def get_expected_result(row):
        candidates = [entry for entry in entries if entry[0] == row[0]]
        return reference_verify_proof(
            root,
            next(
                (entry for entry in candidates if entry[2] == compute_leaf_hash(row)),
                candidates[0],
            ),
            row,
        )

    expected = [
        *map(get_expected_result, rows + tampered_rows),
        (404, None, None, root, None, None, False),
    ]
    report = verification_report(
        manifest,
        add_conflicting_columns(
            documents(spark, [*rows, *tampered_rows, (404, "Smuggled in")])
        ),
    )
    assert to_multiset(report) == to_multiset(expected)
    assert [row[-1] for row in expected] == [True] * len(rows) + [False] * 5


def test_single_leaf_is_the_root(spark, tmp_path):
    docs = documents(spark, [(1, "é")])
    leaf = digest("1:1", "-", "-", "-", "2:é")
    report = verification_report(write_manifest(docs, tmp_path / "manifest"), docs)
    assert collect_tuples(report) == [(1, leaf, leaf, leaf, digest(), leaf, True)]


def test_empty_dataset_has_no_root_and_rejects_all_rows(spark, tmp_path):
    manifest = write_manifest(documents(spark, []), tmp_path / "manifest")
    assert manifest.root is None and manifest.verify(documents(spark, [])).isEmpty()
    assert collect_tuples(
        manifest.verify(make_edge_case_documents(spark)), "verified"
    ) == [(False,)] * len(EDGE_CASE_ROWS)
    with pytest.raises(FileExistsError):
        write_manifest(documents(spark, []), tmp_path / "manifest")
