"""Size-bounded sharding using extendible hashing.

See Fagin et al., "Extendible Hashing" (TODS 1979). A bucket holds the rows whose key hashes start with
its ``prefix`` of ``depth`` bits. Starting from a single root bucket, only buckets over the byte limit are
split on their next bit. As a corpus grows, a row therefore stays in its shard unless that shard splits.
A shard id is its prefix with a leading 1 bit, so the children of shard ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pawledger.llm.corpus import wrap_rows_in_struct
from pawledger.llm.joins import join_side_table
from pawledger.llm.prefix_sums import with_prefix_sums
from pawledger.operators.frames import union_by_name
from pawledger.session import materialize_to_parquet
from pawledger.sources.files import HadoopFileSystem

HASH_BITS = 60
SHARD_BYTES = 32 << 20

_BITS_PER_PASS = 10


class ShardedTable:
    """Reader for the output of :func:`write_shards`: ``data``, partitioned by shard, and the shard ``directory``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._layout = spark.read.parquet(f"{folder}/layout").schema
        self._shard = self._layout.names[-1]
        self._key = self._layout[self._shard].metadata["key"]
        self._data = spark.read.schema(self._layout).parquet(f"{folder}/data")
        self.directory = spark.read.parquet(f"{folder}/directory")

    def rows(self, shard: int | None = None) -> DataFrame:
        """Return the original rows, optionally filtered to a single shard."""
        return (
            self._data
            if shard is None
            else self._data.filter(col(self._shard) == shard)
        ).drop(self._shard)

    def find(self, key: object) -> DataFrame:
        """Return the rows with the given key, scanning only the shard that can contain them."""
        key_value = lit(key).cast(self._layout[self._key].dataType)
        bucket = self.directory.filter(
            _hash_prefix(_hash_key(key_value), col("depth")) == col("prefix")
        ).first()
        return self.rows(bucket.shard if bucket else 0).filter(
            col(self._key).eqNullSafe(key_value)
        )

    def placement(self) -> DataFrame:
        """Return each stored row's key, its ``n_bytes`` and the directory entry of the shard it was read from."""
        row_size = _row_bytes(StructType(self._layout.fields[:-1]))
        sizes_df = self._data.select(
            self._key, row_size.alias("n_bytes"), col(self._shard).alias("shard")
        )
        joined_df = join_side_table(sizes_df, self.directory, "shard", self._key)
        return joined_df.select(self._key, "n_bytes", *self.directory.columns)


def write_shards(
    df: DataFrame, folder: str, key: str = "doc_id", shard_bytes: int = SHARD_BYTES
) -> ShardedTable:
    """Write all rows unchanged as one Parquet file per shard, shuffling them once. ``folder`` must not exist.

    Row size is the uncompressed UTF-8 length of the values cast to strings; nulls count as zero. Rows with
    the same key, including null, always share a shard. If such a group or a single row exceeds ``shard_bytes``,
    it gets a dedicated shard that is marked ``oversized`` and split across several files by content hash,
    with duplicate rows distributed round-robin. Each file is written by its own task, so a task handles about
    ``shard_bytes``, or one larger row, regardless of table size. Any column names are supported.
    Empty input produces an empty shard directory. The directory is written last and acts as the commit marker.
    """
    spark, folder = df.sparkSession, str(folder)
    if HadoopFileSystem(spark, folder).exists(folder):
        raise FileExistsError(f"{folder} exists already")
    directory_df = materialize_to_parquet(plan_shard_directory(df, key, shard_bytes))
    num_files = greatest(
        least(ceil(col("shard_bytes") / shard_bytes), "shard_rows"), lit(1)
    )
    file_offsets_df = materialize_to_parquet(
        with_prefix_sums(
            directory_df.withColumn("files", num_files), ["shard"], {"first": "files"}
        )
    )
    num_tasks, num_multi_file_shards = file_offsets_df.agg(
        greatest(F.sum("files"), lit(1)), count_if(col("files") > 1)
    ).first()
    bucketed_df = _with_bucket(
        wrap_rows_in_struct(df, hash=_hash_key(col(key))), file_offsets_df
    )

    if num_multi_file_shards:
        partitioned_df = _distribute_across_files(bucketed_df, num_tasks)
    else:
        partitioned_df = _assign_files(bucketed_df, lit(0)).repartitionById(
            num_tasks, "file"
        )
    shard_col = "shard"
    while shard_col in map(str.lower, df.columns):
        shard_col += "_"
    output_df = partitioned_df.select(
        "row.*", col("shard").alias(shard_col, metadata={"key": key})
    )
    output_df.write.partitionBy(shard_col).parquet(f"{folder}/data", compression="zstd")
    output_df.limit(0).write.parquet(f"{folder}/layout")
    directory_df.write.parquet(f"{folder}/directory")
    return ShardedTable(spark, folder)


def plan_shard_directory(
    df: DataFrame, key: str = "doc_id", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the non-empty buckets: ``shard``, ``depth``, ``prefix``, ``shard_rows``, ``shard_bytes``, ``oversized``.

    The input is scanned once, keeping only key hashes and row sizes. Each pass aggregates every bucket at the
    next ten depths, and the following pass processes only the hashes whose bucket still needs to split.
    """
    if shard_bytes <= 0:
        raise ValueError("shard_bytes must be positive")
    key_hash = _hash_key(col(key))
    row_size = _row_bytes(df.schema)
    pending_df = materialize_to_parquet(
        df.select(key_hash.alias("lowest"), row_size.alias("shard_bytes"))
    )
    pending_df = pending_df.withColumns(
        {"highest": col("lowest"), "shard_rows": lit(1)}
    )
    agg_funcs = {
        "shard_rows": F.sum,
        "shard_bytes": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > shard_bytes) & (min_hash != max_hash)

    needs_split = should_split(col("shard_bytes"), col("lowest"), col("highest"))
    bucket_dfs = []
    for max_depth in range(_BITS_PER_PASS, HASH_BITS + 1, _BITS_PER_PASS):
        leaf_prefix = _hash_prefix(col("lowest"), lit(max_depth))
        depths = sequence(
            lit(max_depth - _BITS_PER_PASS + 1 if bucket_dfs else 0), lit(max_depth)
        )
        leaves_df = (
            pending_df.groupBy(leaf_prefix.alias("cell"))
            .agg(*agg_exprs)
            .withColumn("depth", explode(depths))
        )
        buckets_df = leaves_df.groupBy(
            "depth", _hash_prefix(col("lowest"), col("depth")).alias("prefix")
        ).agg(*agg_exprs)
        bucket_dfs.append(materialize_to_parquet(buckets_df))
        split_prefixes_df = (
            bucket_dfs[-1]
            .filter(needs_split & (col("depth") == max_depth))
            .select("prefix")
        )
        if split_prefixes_df.isEmpty():
            break
        pending_df = materialize_to_parquet(
            pending_df.join(split_prefixes_df, leaf_prefix == col("prefix"), "semi")
        )

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_needs_split = should_split(
        *(
            agg_funcs[name](name).over(sibling_window)
            for name in ("shard_bytes", "lowest", "highest")
        )
    )
    shard_id = call_function("shiftleft", lit(1).cast("long"), col("depth")) + col(
        "prefix"
    )
    return (
        union_by_name(bucket_dfs)
        .withColumn("reached", (col("depth") == 0) | parent_needs_split)
        .filter(col("reached") & ~needs_split)
        .select(shard_id.alias("shard"), "depth", "prefix", "shard_rows", "shard_bytes")
        .withColumn("oversized", col("shard_bytes") > shard_bytes)
    )


def _assign_files(
    bucketed_df: DataFrame, file_index: Column, *extra_cols: Column
) -> DataFrame:
    return bucketed_df.select(
        "row",
        "bucket.shard",
        (col("bucket.first") + file_index).cast("int").alias("file"),
        *extra_cols,
    )


def _distribute_across_files(bucketed_df: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition rows by output file when at least one shard spans multiple files.

    Duplicate rows in those shards are shuffled as one row per file with a count, then expanded again.
    """
    num_files = col("bucket.files")
    num_copies = col("count")
    file_offset = col("turn")
    row_counts_df = bucketed_df.filter(num_files > 1).groupBy("row", "bucket").count()
    exploded_df = row_counts_df.withColumn(
        "turn", explode(sequence(lit(0), least(num_copies, num_files) - 1))
    )
    file_index = (pmod(xxhash64(to_json("row")), num_files) + file_offset) % num_files
    multi_file_df = _assign_files(
        exploded_df,
        file_index,
        ceil((num_copies - file_offset) / num_files).alias("copies"),
    )
    assigned_df = _assign_files(
        bucketed_df.filter(num_files == 1), lit(0), lit(1).alias("copies")
    ).union(multi_file_df)
    return assigned_df.repartitionById(num_tasks, "file").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _with_bucket(hashed_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Add the ``bucket`` for each ``hash`` by joining to a lookup table keyed on the hash's leading bits.

    The table has roughly one slot per bucket. Shallower buckets fill several slots and deeper buckets
    share a slot, so a single very deep bucket does not grow the table exponentially.
    """
    slot_bits = directory_df.count().bit_length()
    padding_bits = greatest(slot_bits - col("depth"), lit(0))
    slot_prefix = call_function(
        "shiftright", col("prefix"), greatest(col("depth") - slot_bits, lit(0))
    )
    slot_range = sequence(
        call_function("shiftleft", slot_prefix, padding_bits),
        call_function("shiftleft", slot_prefix + 1, padding_bits) - 1,
    )
    lookup_df = (
        directory_df.select(
            explode(slot_range).alias("slot"), struct("*").alias("bucket")
        )
        .groupBy("slot")
        .agg(collect_list("bucket").alias("buckets"))
    )
    keyed_df = hashed_df.withColumn("slot", _hash_prefix(col("hash"), lit(slot_bits)))
    matching_buckets = F.filter(
        "buckets",
        lambda bucket: _hash_prefix(col("hash"), bucket["depth"]) == bucket["prefix"],
    )
    return join_side_table(
        keyed_df, materialize_to_parquet(lookup_df), "slot", "hash"
    ).withColumn("bucket", matching_buckets[0])


def _hash_key(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return call_function("shiftright", key_hash, HASH_BITS - depth)


def _row_bytes(schema: StructType) -> Column:
    values = (
        col(f"`{name.replace('`', '``')}`").cast("string") for name in schema.names
    )
    return sum(zeroifnull(octet_length(value)).cast("long") for value in values)
