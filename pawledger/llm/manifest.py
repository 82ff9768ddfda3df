"""Merkle manifest of a dataset: a root hash that commits to every row, with an inclusion proof per row.

A row's *leaf* is the digest of its fields. Each source's leaves are sorted by id and hashed in groups of 16,
level by level, into its *subroot*. The subroots, sorted by source, are hashed the same way into the *root*.
Digests are SHA-256 in lower-case hex, and a group is hashed as the concatenation of its hex digests.

Only every n-th level is stored. The nodes between two such *checkpoint* levels form aligned subtrees of bounded
size. To extract proofs, each subtree is rebuilt from its stored nodes, used for sibling lookups and discarded.
The proof above a subtree is joined once per subtree, not per row, so full proofs are never shuffled or stored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pawledger.llm.corpus import doc_id
from pawledger.llm.joins import salted_left_join
from pawledger.llm.prefix_sums import with_row_index
from pawledger.llm.task_files import resolve_new_folder
from pawledger.operators.frames import union_by_name
from pawledger.session import materialize_to_parquet
from pawledger.sources.files import HadoopFileSystem

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_FANOUT_BITS = 4
FANOUT = 1 << _FANOUT_BITS
# Each subtree is rebuilt in a single row; this limit keeps that row below 300 KB.
_MAX_LEVEL_STRIDE = 3
_SUBTREE_KEY = ["tree", "subtree"]
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``-`` if null, otherwise as ``<byte length>:<text>``."""
    values = [col(f"`{name}`").cast("string") for name in fields]
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with the trusted root is enough to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda acc, siblings: _combine_digests(
            siblings["before"], acc, siblings["after"]
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, from the leaf level up and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat_ws("", step["before"], step["after"])),
            "",
        ),
        256,
    )


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees whose levels 0, ``apart``, 2 x ``apart`` and so on up to ``top`` are stored in a folder.

    Each node has a ``tree``, a ``place`` (its index in the level) and a ``digest``. The root of a shorter tree is
    propagated upward unchanged, so the top level contains every tree's root.
    """

    spark: SparkSession
    folder: str
    apart: int
    top: int

    @classmethod
    def write(cls, leaves: DataFrame, folder: str, stride: int) -> _MerkleForest:
        leaves.write.parquet(f"{folder}/level-0")
        max_index = (
            leaves.sparkSession.read.parquet(f"{folder}/level-0")
            .agg(F.max("place"))
            .first()[0]
            or 0
        )
        num_checkpoints = -(-max_index.bit_length() // (_FANOUT_BITS * stride))
        forest = cls(leaves.sparkSession, folder, stride, num_checkpoints * stride)
        for level in range(0, forest.top, stride):
            subtrees = forest._subtrees(forest._in_subtrees(forest.level(level)))
            subtree_roots = subtrees.selectExpr(
                "tree", "subtree AS place", f"nodes_{stride}[0] AS digest"
            )
            subtree_roots.write.parquet(f"{folder}/level-{level + stride}")
        return forest

    def level(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/level-{level}")

    def roots(self) -> DataFrame:
        return self.level(self.top).select("tree", "digest")

    def with_proofs(
        self, targets: DataFrame, root_proofs: DataFrame, few: bool = False
    ) -> DataFrame:
        """Add a ``proof`` to each target leaf, ending with its tree's proof from ``root_proofs``.

        Set ``few`` when the targets are sparse, to skip rebuilding subtrees that contain none of them.
        """
        rows = self._in_subtrees(targets)
        leaves = self._in_subtrees(self.level(0))
        subtrees = self._proved_subtrees(
            leaves.join(rows, _SUBTREE_KEY, "semi") if few else leaves, 0, root_proofs
        )
        proofs_df = rows.join(subtrees.hint("merge"), _SUBTREE_KEY, "left").withColumn(
            "proof", self._proof()
        )
        return proofs_df.select(*targets.columns, *root_proofs.drop("tree").columns)

    def _proved_subtrees(
        self, nodes: DataFrame, level: int, root_proofs: DataFrame
    ) -> DataFrame:
        """Build the subtrees over the given nodes of a stored level, each with the proof of its root."""
        if level + self.apart >= self.top:
            subtree_proofs = root_proofs.withColumn("subtree", lit(0).cast("long"))
        else:
            parents = self._proved_subtrees(
                self._in_subtrees(self.level(level + self.apart)),
                level + self.apart,
                root_proofs,
            )
            first_index = col("subtree") * FANOUT**self.apart
            subtree_proofs = (
                parents.withColumn(
                    "place",
                    explode(sequence(first_index, first_index + size("nodes_0") - 1)),
                )
                .withColumn("proof", self._proof())
                .select(*root_proofs.columns, col("place").alias("subtree"))
            )
        return self._subtrees(nodes).join(subtree_proofs.hint("merge"), _SUBTREE_KEY)

    def _in_subtrees(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn(
            "subtree", shiftright("place", _FANOUT_BITS * self.apart)
        )

    def _subtrees(self, nodes: DataFrame) -> DataFrame:
        """Return one row per aligned subtree, with a digest array per height. ``nodes_0`` is the stored level."""
        sorted_nodes = sort_array(collect_list(struct("place", "digest")))
        subtrees = nodes.groupBy(*_SUBTREE_KEY).agg(
            sorted_nodes["digest"].alias("nodes_0")
        )
        for height in range(self.apart):
            subtrees = subtrees.withColumn(
                f"nodes_{height + 1}", _parent_digests(col(f"nodes_{height}"))
            )
        return subtrees

    def _proof(self) -> Column:
        """Build the proof of a node joined to its subtree: its siblings there, then the subtree root's proof."""
        return concat(
            array_compact(array(*map(self._siblings, range(self.apart)))), "proof"
        )

    def _siblings(self, height: int) -> Column:
        """Return the siblings of a node's ancestor at ``height``, or null if that ancestor is the tree's root."""
        nodes = col(f"nodes_{height}")
        idx = shiftright(
            col("place") % FANOUT**self.apart, _FANOUT_BITS * height
        ).cast("int")
        before = F.slice(nodes, idx - idx % FANOUT + 1, idx % FANOUT)
        after = F.slice(nodes, idx + 2, FANOUT - 1 - idx % FANOUT)
        return when(
            ~_is_root(nodes), struct(before.alias("before"), after.alias("after"))
        )


class Manifest:
    """A manifest stored by :func:`write_manifest`. ``root`` is None if the dataset is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        header = json.loads(
            HadoopFileSystem(spark, str(folder)).read_text(f"{folder}/manifest.json")
        )
        self.root = header["root"]
        self.fields = header["fields"]
        self._rows, self._sources = (
            _MerkleForest(
                spark,
                f"{folder}/{name}",
                header["levels_apart"],
                header["top_levels"][name],
            )
            for name in ("rows", "sources")
        )

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``, which differs between releases exactly when the source does."""
        return self._rows.roots().select("tree.source", col("digest").alias("subroot"))

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for all rows, or for the given ids.

        A proof lists the siblings ``before`` and ``after`` the node at each level from the leaf up to the root.
        Only subtrees that contain a requested row are rebuilt.
        """
        entries = self._rows.level(0)
        if ids is not None:
            entries = entries.join(ids.select(doc_id()).distinct(), "doc_id", "semi")
        proofs_df = self._rows.with_proofs(
            entries, self._subroot_proofs(), few=ids is not None
        )
        return proofs_df.selectExpr(
            "doc_id", "tree.source", "digest AS leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check whether each row of ``docs`` is in the dataset and unchanged.

        A row is compared with its exactly matching entry or, failing that, the first entry with its ``doc_id``
        (null-safe). The result has that entry's ``leaf``, ``subroot`` and ``proof``, the manifest's ``root``, the
        ``folded_root`` recomputed from the input row, and ``verified``, which is true if the two roots match. A row
        with an unknown id has no entry and fails verification. Duplicate rows each get the same result.
        """
        return (
            self._rows.with_proofs(self._claims(docs), self._subroot_proofs())
            .withColumn("folded_root", folded(col("given"), col("proof")))
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                "doc_id",
                "leaf",
                "subroot",
                lit(self.root).cast("string").alias("root"),
                "proof",
                "folded_root",
                coalesce(col("folded_root") == self.root, lit(False)).alias("verified"),
            )
        )

    def _claims(self, docs: DataFrame) -> DataFrame:
        """Return each distinct row's digest (``given``), count (``copies``) and the entry to verify it against."""
        entry = struct("tree", "place", col("digest").alias("leaf")).alias("entry")
        id_key = struct(doc_id()).alias("id")
        first_entry = F.min("entry").alias("entry")
        entries = self._rows.level(0).select(
            id_key, col("digest").alias("given"), entry
        )
        inputs = docs.select(
            id_key, leaf_digest(self.fields).alias("given"), lit(1).alias("copies")
        )
        grouped = (
            union_by_name([inputs, entries])
            .groupBy("id", "given")
            .agg(F.sum("copies").alias("copies"), first_entry)
        )
        distinct_inputs = materialize_to_parquet(grouped.filter(isnotnull("copies")))
        unmatched = distinct_inputs.filter(isnull("entry")).drop("entry")
        fallback_matches = salted_left_join(
            unmatched, entries.groupBy("id").agg(first_entry), "id", "given"
        )
        exact_matches = distinct_inputs.filter(isnotnull("entry"))
        matches = union_by_name([exact_matches, fallback_matches]).select(
            "id.doc_id", "given", "copies", "entry.*"
        )
        # Rows without an entry belong to no tree. Give them a hash-based index to avoid skewing a single task.
        return matches.withColumn(
            "place", coalesce("place", F.abs(F.hash("given").cast("long")))
        )

    def _subroot_proofs(self) -> DataFrame:
        root_proofs = self._sources.roots().select(
            "tree", array().cast(_PROOF_SCHEMA).alias("proof")
        )
        source_proofs = self._sources.with_proofs(self._sources.level(0), root_proofs)
        return source_proofs.selectExpr("source AS tree", "digest AS subroot", "proof")


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
    levels_apart: int = 2,
) -> Manifest:
    """Write a manifest of all rows' ``fields`` to a new folder, storing every ``levels_apart``-th level.

    Texts of any length are hashed once, map-side, so only digests are shuffled. Null and empty fields hash
    differently. Null sources and null ids sort first, rows that share an id are ordered by leaf digest, and
    duplicate rows each get a leaf. Extra columns are ignored. A source of any size is distributed across the
    cluster. The output is complete once ``manifest.json`` exists.
    """
    if not 1 <= levels_apart <= _MAX_LEVEL_STRIDE:
        raise ValueError(f"levels_apart must be from 1 to {_MAX_LEVEL_STRIDE}")
    spark = docs.sparkSession
    folder = resolve_new_folder(spark, folder)
    source_key = struct(col("source").cast("string").alias("source"))
    leaves = docs.select(
        source_key.alias("tree"), doc_id(), leaf_digest(fields).alias("digest")
    )
    row_forest = _MerkleForest.write(
        with_row_index(leaves, ["doc_id", "digest"], ["tree"]),
        f"{folder}/rows",
        levels_apart,
    )
    subroots = with_row_index(
        row_forest.roots().withColumnRenamed("tree", "source"), ["source"]
    )
    source_forest = _MerkleForest.write(
        subroots.withColumn("tree", lit(0)), f"{folder}/sources", levels_apart
    )
    header = {
        "root": source_forest.roots().agg(F.max("digest")).first()[0],
        "fields": list(fields),
        "levels_apart": levels_apart,
        "top_levels": {"rows": row_forest.top, "sources": source_forest.top},
    }
    HadoopFileSystem(spark, folder).create_text(
        f"{folder}/manifest.json", json.dumps(header)
    )
    return Manifest(spark, folder)


def _combine_digests(*digests: Column) -> Column:
    return sha2(concat_ws("", *digests), 256)


def _is_root(nodes: Column) -> Column:
    """Check for the root level. The first subtree has a single node only if the whole level does."""
    return (col("subtree") == 0) & (size(nodes) == 1)


def _parent_digests(nodes: Column) -> Column:
    starts = sequence(lit(1), size(nodes), lit(FANOUT))
    return when(_is_root(nodes), nodes).otherwise(
        transform(starts, lambda i: _combine_digests(F.slice(nodes, i, FANOUT)))
    )
