import math

import pyarrow.parquet as pq
import pytest
import xxhash

from pawledger.llm.plans import shard_placement
from pawledger.llm.sharding import plan_shard_directory, write_shards
from tests.llm.support import documents, make_edge_case_documents, generate_text, stored
from tests.support import to_multiset, collect_tuples


def weight(row):
    return sum(len(str(value).encode()) for value in row if value is not None)


def reference_shards(rows, max_bytes, shard=1):
    """Return the document IDs in each shard, recursively splitting oversized shards on the next hash bit."""
    if len(rows) <= 1 or sum(map(weight, rows)) <= max_bytes:
        return {shard: {row[0] for row in rows}} if rows else {}
    buckets = [], []
    for row in rows:
        id_hash = xxhash.xxh64_intdigest(row[0].to_bytes(8, "little", signed=True), 42)
        buckets[id_hash >> 64 - shard.bit_length() & 1].append(row)
    return reference_shards(buckets[0], max_bytes, 2 * shard) | reference_shards(
        buckets[1], max_bytes, 2 * shard + 1
    )


def test_only_oversized_buckets_split_and_all_rows_round_trip(
    spark, sample_dir, tmp_path
):
    rows = stored(sample_dir, "documents")
    table = write_shards(
        documents(spark, rows), tmp_path / "shards", shard_bytes=80_000
    )
    expected = reference_shards(rows, 80_000)
    assert to_multiset(
        collect_tuples(table.placement(), "doc_id", "shard")
    ) == to_multiset(
        (doc_id, shard) for shard in expected for doc_id in expected[shard]
    )
    directory = table.directory.collect()
    assert (
        len({row.depth for row in directory}) > 1
        and max(row.shard_bytes for row in directory) <= 80_000
    )
    files = list((tmp_path / "shards").glob("data/*/*.parquet"))
    assert (
        len(files) == len(expected)
        and max(file.stat().st_size for file in files) <= 80_000
    )
    assert to_multiset(table.rows()) == to_multiset(rows)
    assert (
        collect_tuples(table.find(rows[17][0])) == [rows[17]]
        and table.find(-1).collect() == []
    )


def test_splitting_continues_across_multiple_passes(spark):
    rows = [(doc_id, "x" * 60) for doc_id in range(3000)]
    directory = plan_shard_directory(documents(spark, rows), shard_bytes=100).collect()
    assert {row.shard for row in directory} == set(reference_shards(rows, 100))
    assert max(row.depth for row in directory) > 20


def test_unsplittable_shard_is_flagged_as_oversized(spark, tmp_path):
    rows = [(1, generate_text(seed, 20)) for seed in range(40)] + [
        (doc_id, "small") for doc_id in range(2, 30)
    ]
    table = write_shards(documents(spark, rows), tmp_path / "shards", shard_bytes=1000)
    assert set(
        collect_tuples(table.placement().filter("oversized"), "doc_id", "shard_rows")
    ) == {(1, 40)}
    oversized = table.directory.filter("oversized").first()
    files = list((tmp_path / "shards").glob(f"data/shard={oversized.shard}/*.parquet"))
    assert len(files) == math.ceil(oversized.shard_bytes / 1000)
    assert to_multiset(collect_tuples(table.rows(), "doc_id", "text")) == to_multiset(
        rows
    )


def test_duplicate_rows_are_distributed_evenly_across_shard_files(spark, tmp_path):
    rows = [(1, "x" * 99)] * 95 + [(2, "small")]
    table = write_shards(documents(spark, rows), tmp_path / "shards", shard_bytes=1000)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "shards").glob("data/*/*.parquet")
    ]
    assert sorted(row_counts) == [1] + [9] * 5 + [10] * 5
    assert to_multiset(collect_tuples(table.rows(), "doc_id", "text")) == to_multiset(
        rows
    )


def test_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    table = write_shards(docs, tmp_path / "shards", shard_bytes=2000)
    assert table.rows().dtypes == docs.dtypes and to_multiset(
        table.rows()
    ) == to_multiset(docs)
    assert sorted(collect_tuples(table.placement().filter("oversized"), "doc_id")) == [
        (7,),
        (10,),
    ]
    assert table.find(None).count() == 1 and table.find(8).count() == 2


def test_sample_row_sizes_include_all_columns(spark, sample_dir):
    row_sizes = collect_tuples(shard_placement(spark, sample_dir), "doc_id", "n_bytes")
    assert to_multiset(row_sizes) == to_multiset(
        (row[0], weight(row)) for row in stored(sample_dir, "documents")
    )


def test_empty_input_writes_empty_table_that_cannot_be_overwritten(spark, tmp_path):
    table = write_shards(documents(spark, []), tmp_path / "shards")
    assert (
        table.rows().collect()
        == table.placement().collect()
        == table.find(1).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), tmp_path / "shards")
