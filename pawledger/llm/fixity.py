"""Audit replicas of a web archive with Merkle trees.

The leaves of a tree are the SHA-256 digests of an archive's records. Each level 1 node hashes, in order, the
records that start within one 64 KiB range, and each higher node hashes up to 64 children. Because nodes
cover fixed offset ranges and the height is fixed, trees from different replicas and dates are comparable.
An audit compares the roots first, then descends only into the children of nodes that differ.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    min_by,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
)

from pawledger.llm.warc import is_valid_record, compute_record_digests
from pawledger.session import materialize_to_parquet
from pawledger.sources.files import HadoopFileSystem

# Right shift, per level, that maps a node's id (the byte offset for leaves) to its parent's id.
# An archive of up to 1 TiB has a single root.
PARENT_SHIFTS = (16, 6, 6, 6, 6)
TREE_HEIGHT = len(PARENT_SHIFTS)

_SIDES = ("primary", "replica")


class MerkleTree(NamedTuple):
    """Merkle trees for all archives in the ``replica`` directory, stored under ``folder``."""

    spark: SparkSession
    replica: str
    folder: str

    def level(self, level: int) -> DataFrame:
        """Read the ``archive``, ``node`` and ``digest`` of each node at a level. Level 0 also has record metadata."""
        return self.spark.read.parquet(f"{self.folder}/level-{level}")

    def roots(self) -> DataFrame:
        return self.level(TREE_HEIGHT)


def build_tree(spark: SparkSession, replica: str, folder: str) -> MerkleTree:
    """Scan every archive in a replica once and write its Merkle tree to a new folder."""
    tree = MerkleTree(
        spark, HadoopFileSystem(spark, str(replica)).absolute(str(replica)), str(folder)
    )
    compute_record_digests(spark, tree.replica).withColumnRenamed(
        "offset", "node"
    ).write.parquet(f"{folder}/level-0")
    for level, shift in enumerate(PARENT_SHIFTS):
        children = sort_array(collect_list(format_string("%016x%s", "node", "digest")))
        grouped_by_parent = tree.level(level).groupBy(
            "archive", shiftright("node", shift).alias("parent")
        )
        parents_df = grouped_by_parent.agg(
            sha2(concat_ws(" ", lit(level + 1), children), 256).alias("digest")
        )
        parents_df.withColumnRenamed("parent", "node").write.parquet(
            f"{folder}/level-{level + 1}"
        )
    return tree


def find_differing_nodes(
    primary: MerkleTree, replica: MerkleTree, level: int
) -> DataFrame:
    """Return the nodes that differ at a level, with each side's version (null if absent) in ``primary`` and ``replica``."""
    side_dfs = [
        tree.level(level).select("archive", "node", struct("*").alias(side))
        for side, tree in (("primary", primary), ("replica", replica))
    ]
    nodes_df = side_dfs[0].unionByName(side_dfs[1], allowMissingColumns=True)
    if level < TREE_HEIGHT:
        differing_parents_df = find_differing_nodes(primary, replica, level + 1)
        parent_keys_df = materialize_to_parquet(
            differing_parents_df.select("archive", col("node").alias("parent"))
        )
        with_parent_df = nodes_df.withColumn(
            "parent", shiftright("node", PARENT_SHIFTS[level])
        )
        nodes_df = with_parent_df.join(parent_keys_df, ["archive", "parent"], "semi")
    paired_df = nodes_df.groupBy("archive", "node").agg(
        F.max("primary").alias("primary"), F.max("replica").alias("replica")
    )
    return paired_df.filter(~col("primary.digest").eqNullSafe(col("replica.digest")))


def audit_replicas(primary: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Report the differences between two replicas by ``archive`` and ``offset``.

    Records are matched across sides by digest, then by record id, then by offset. Each record that is ``altered``,
    ``missing`` from the replica or ``extra`` in it gets its own row with that ``finding``. Records that only
    ``moved`` by the same distance are aggregated into one row, which identifies the first record, counts them in
    ``n_records`` and sums their lengths. All other differing records are re-read in chunks and validated against
    their own checksums to show which side is intact. ``offset`` refers to the primary if it has the record.

    Returns no rows if the replicas are identical or both empty.
    """
    versions_df = find_differing_nodes(primary, replica, 0).unpivot(
        "archive", ["primary", "replica"], "side", "record"
    )
    pairs_df = _pair_records(materialize_to_parquet(versions_df.dropna()))
    finding = (
        when(col("primary.digest") == col("replica.digest"), "moved")
        .when(isnull("replica"), "missing")
        .when(isnull("primary"), "extra")
        .otherwise("altered")
    )
    offset_delta = (col("replica.node") - col("primary.node")).cast("string")
    group_key = when(finding == "moved", offset_delta).otherwise(col("pair"))
    findings_df = pairs_df.groupBy("archive", finding.alias("finding"), group_key).agg(
        count("*").alias("n_records"),
        *(min_by(side, f"{side}.node").alias(side) for side in _SIDES),
        *(F.sum(f"{side}.length").alias(f"{side}_length") for side in _SIDES),
    )
    return findings_df.select(
        "archive",
        coalesce("primary.node", "replica.node").alias("offset"),
        "finding",
        "n_records",
        *(
            coalesce(f"primary.{name}", f"replica.{name}").alias(name)
            for name in ("record_id", "target_uri")
        ),
        "primary_length",
        col("replica.node").alias("replica_offset"),
        "replica_length",
        _check_integrity(primary.replica, "primary").alias("primary_sound"),
        _check_integrity(replica.replica, "replica").alias("replica_sound"),
    )


def _pair_records(versions_df: DataFrame) -> DataFrame:
    """Match ``primary`` and ``replica`` records into one row per ``pair``. An unmatched record's other side is null."""
    fallback_key = concat_ws(" ", "side", "record.node")
    records_df = versions_df.withColumn("pair", lit(None).cast("string"))
    for match_field in ("digest", "record_id"):
        match_key = coalesce(
            "pair",
            concat(lit(f"{match_field} "), f"record.{match_field}"),
            fallback_key,
        )
        rank = row_number().over(
            Window.partitionBy("archive", "alike", "side").orderBy("record.node")
        )
        has_match = count("*").over(
            Window.partitionBy("archive", "alike", "turn")
        ) == len(_SIDES)
        ranked_df = (
            records_df.withColumn("alike", match_key)
            .repartition("archive", "alike")
            .withColumn("turn", rank)
        )
        records_df = ranked_df.withColumn(
            "pair", when(has_match, concat_ws(" ", "alike", "turn"))
        )
    grouped_by_pair = records_df.groupBy(
        "archive", coalesce("pair", col("record.node").cast("string")).alias("pair")
    )
    return grouped_by_pair.agg(
        *(
            F.max(when(col("side") == side, col("record"))).alias(side)
            for side in _SIDES
        )
    )


def _check_integrity(folder: str, side: str) -> Column:
    @arrow_udf("boolean")
    def validate_records(
        archives: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        byte_ranges = zip(
            archives.to_pylist(), offsets.to_pylist(), lengths.to_pylist()
        )
        return pa.array(
            [
                length and is_valid_record(f"{folder}/{archive}", offset, length)
                for archive, offset, length in byte_ranges
            ],
            pa.bool_(),
        )

    return validate_records(
        "archive",
        f"{side}.node",
        when(col("finding") != "moved", col(f"{side}.length")),
    )
