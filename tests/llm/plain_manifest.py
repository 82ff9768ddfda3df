"""Pure-Python reference implementation of the Merkle manifest that materializes every tree level."""

import hashlib
from collections import defaultdict


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def nulls_first_key(value):
    return value is not None, value


def build_merkle_tree(nodes):
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for proof, pos in zip(proofs, positions):
            proof.append(
                (groups[pos // 16][: pos % 16], groups[pos // 16][pos % 16 + 1 :])
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // 16 for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows):
    """Return the Merkle root and a (doc_id, source, leaf, subroot, proof) entry for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first_key(row[3]),
            nulls_first_key(row[0]),
            compute_leaf_hash(row),
        ),
    ):
        rows_by_source[row[3]].append(row)
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row) for row in source_rows])
        for source_rows in rows_by_source.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return root, [
        (row[0], row[3], compute_leaf_hash(row), subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def reference_verify_proof(root, entry, row):
    doc_id, _, leaf, subroot, proof = entry
    node = compute_leaf_hash(row)
    for left, right in proof:
        node = digest(*left, node, *right)
    siblings = [sibling for left, right in proof for sibling in left + right]
    return doc_id, leaf, subroot, root, digest(*siblings), node, node == root
