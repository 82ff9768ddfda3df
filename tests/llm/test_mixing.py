from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, least, lit

from pawledger.llm.joins import join_side_table
from pawledger.llm.mixing import Mixture
from pawledger.llm.plans import source_mix
from pawledger.llm.prefix_sums import with_prefix_sums
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    only_spark_functions,
    generate_text,
    stored,
    split_words,
)
from tests.support import to_multiset, collect_tuples


def reference_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(split_words(row[1]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | {
                source: words_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(allocation, rows, slack=0.5):
    sizes, targets = reference_targets(rows)
    assert to_multiset((row.doc_id, row.size) for row in allocation) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= slack
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_every_sample_source_gets_its_exact_budget(spark, sample_dir):
    with only_spark_functions() as assert_no_udf:
        allocation = assert_no_udf(source_mix(spark, sample_dir))
    assert_meets_targets(allocation.collect(), stored(sample_dir, "documents"))


def test_small_sources_are_upsampled_and_documents_match_allocation(spark):
    counts = {"a": 300, "b": 2, "c": 30, "d": 18, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [
        " " + generate_text(doc_id, 5 + doc_id % 40).replace(" ", "\n ", 1)
        for doc_id in range(len(sources))
    ]
    rows = [
        (doc_id, text, "en", source, len(text))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    mixture = Mixture(documents(spark, rows))
    allocation = mixture.allocation().collect()
    assert_meets_targets(allocation, rows)
    assert to_multiset(
        Mixture(documents(spark, rows[::-1]).repartition(7)).allocation()
    ) == to_multiset(allocation)

    word_counts = Counter()
    for row in mixture.documents().collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter({row.doc_id: row.taken for row in allocation})


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", ["a", "b", None][doc_id % 3])
        for doc_id in range(90)
    ]
    allocation = Mixture(
        documents(spark, rows), {"a": 3, None: 1}, volume=0.5, seed=5
    ).allocation()
    assert dict(collect_tuples(allocation.groupBy("source").sum("taken"))) == {
        "a": 338,
        "b": 0,
        None: 113,
    }


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixture = Mixture(docs)
    allocation = mixture.allocation().collect()
    assert_meets_targets(allocation, EDGE_CASE_ROWS, slack=1.5)
    mixed_df = mixture.documents()
    assert mixed_df.dtypes == docs.dtypes
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in allocation
    )


def test_duplicate_rows_are_truncated_equally(spark):
    mixture = Mixture(
        documents(spark, [(1, "a b c d e f g h i j", "en", "web")] * 3), volume=0.5
    )
    assert collect_tuples(mixture.documents(), "text") == [("a b c d e",)] * 3


def test_empty_input(spark):
    mixture = Mixture(documents(spark, []))
    assert mixture.allocation().collect() == mixture.documents().collect() == []


def test_prefix_sums_carry_across_range_partitions_within_a_group(spark):
    df = spark.range(5000).select("id", least(col("id") % 10, lit(2)).alias("kind"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prefix_sums = dict(
            collect_tuples(
                with_prefix_sums(df, ["id"], {"before": "id"}, ["kind"]), "id", "before"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for kind in range(3):
        ids = [row_id for row_id in range(5000) if min(row_id % 10, 2) == kind]
        assert [prefix_sums[row_id] for row_id in ids] == [0, *accumulate(ids[:-1])]


def test_side_table_above_broadcast_threshold_matches_regular_join(spark):
    df = spark.range(500).withColumn("kind", col("id") % 4)
    side_df = spark.range(3).toDF("kind")
    assert to_multiset(
        join_side_table(df, side_df, "kind", "id", broadcast_rows=2)
    ) == to_multiset(df.join(side_df, "kind"))
