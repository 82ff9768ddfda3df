from collections import Counter
from itertools import accumulate

import corpus_pipeline
from pawledger.llm.corpus import read_table
from pawledger.llm.token_store import TokenStore
from pawledger.session import materialize_to_parquet
from tests.llm.plain_classifier import train_reference_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    stored,
    add_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.support import to_multiset


def collect_stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize_to_parquet(stage(spark, results[-1], data_dir)))
    return [result.collect() for result in results]


def test_each_stage_takes_effect(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    raw, filtered, deduplicated, decontaminated, mixed, encoded = collect_stage_results(
        spark, docs, sample_dir
    )
    assert set(raw) > set(filtered) > set(deduplicated) > set(decontaminated)

    retained_ids = {row.doc_id for row in filtered}
    confusion_matrix = Counter(
        (quality, doc_id in retained_ids)
        for doc_id, quality, _ in stored(sample_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    benchmark_items = [text for _, text in stored(sample_dir, "benchmark")]
    assert set(deduplicated) - set(decontaminated) == {
        row for row in deduplicated if any(item in row.text for item in benchmark_items)
    }

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    sample_counts = Counter(row.doc_id for row in mixed)
    assert (
        abs(words_before - words_after)
        <= len({row.source for row in decontaminated}) / 2
    )
    assert (
        set(sample_counts) < {row.doc_id for row in decontaminated}
        and max(sample_counts.values()) > 1
    )
    assert Counter(row.doc_id for row in encoded) == sample_counts

    assert to_multiset(
        corpus_pipeline.run(spark, sample_dir, str(tmp_path / "tokens"))
    ) == to_multiset(encoded)
    assert TokenStore(spark, tmp_path / "tokens").documents().count() == len(mixed)


def assert_stage_keeps_rows(stage, spark, data_dir, rows, expected_rows):
    docs = add_conflicting_columns(documents(spark, rows))
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result) == to_multiset(
        add_conflicting_columns(documents(spark, expected_rows))
    )


def test_quality_filter_matches_reference_model_on_edge_case_rows(spark, small_dir):
    model = train_reference_model(spark, small_dir)
    rows = EDGE_CASE_ROWS + stored(small_dir, "documents")
    expected_rows = [row for row in rows if model.score(row[1]) >= 0.3]
    assert 0 < len(expected_rows) < len(rows)
    assert_stage_keeps_rows(
        corpus_pipeline.filter_quality, spark, small_dir, rows, expected_rows
    )


def test_deduplication_keeps_one_blank_row_and_one_row_per_duplicate_group(
    spark, small_dir
):
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 9)}
    assert_stage_keeps_rows(
        corpus_pipeline.deduplicate, spark, small_dir, EDGE_CASE_ROWS, expected_rows
    )


def test_decontamination_drops_only_edge_case_rows_ending_in_a_benchmark_item(
    spark, small_dir
):
    benchmark_item = stored(small_dir, "benchmark")[0][1]
    contaminated_rows = [
        (doc_id, f"{text or ''} {benchmark_item}", *rest)
        for doc_id, text, *rest in EDGE_CASE_ROWS
    ]
    assert_stage_keeps_rows(
        corpus_pipeline.decontaminate,
        spark,
        small_dir,
        EDGE_CASE_ROWS + contaminated_rows,
        EDGE_CASE_ROWS,
    )


def test_mixing_edge_case_rows_meets_source_targets_using_original_text(
    spark, small_dir
):
    docs = make_edge_case_documents(spark)
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    assert mixed.dtypes == docs.dtypes
    originals = {row.doc_id: row for row in docs.collect()}
    words_by_source = Counter()
    for row in mixed.collect():
        original = originals[row.doc_id]
        assert split_words(row.text) and original.text.startswith(row.text)
        assert (row[2:4], row[5:]) == (original[2:4], original[5:])
        words_by_source[row.source] += len(split_words(row.text))
    assert all(
        abs(words_by_source[source] - target) <= 1.5
        for source, target in reference_targets(EDGE_CASE_ROWS)[1].items()
    )


def test_edge_case_rows_are_encoded_in_doc_id_order(spark, small_dir):
    encoded = (
        corpus_pipeline.encode_tokens(spark, make_edge_case_documents(spark), small_dir)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in encoded] == [
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in encoded] == [
        0,
        *accumulate(row.n_tokens for row in encoded[:-1]),
    ]
    assert [row.doc_id for row in encoded if row.n_tokens == 1] == [1, 2]


def test_every_stage_handles_empty_input(spark, small_dir):
    assert collect_stage_results(spark, documents(spark, []), small_dir) == [[]] * 6
