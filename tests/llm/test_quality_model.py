import math
from collections import defaultdict

import numpy as np
import pytest

from pawledger.llm.corpus import held_out, read_table
from pawledger.llm.plans import quality_scores, quality_weights
from pawledger.llm.quality_model import (
    Ftrl,
    features,
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
)
from pawledger.operators.frames import create_literal_df
from tests.llm.plain_classifier import train_reference_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_matches_published_per_coordinate_update_rule():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    state = np.zeros((2, 64))
    z, n = defaultdict(float), defaultdict(float)

    def reference_weight(index):
        if abs(z[index]) <= ftrl.l1:
            return 0
        return -(z[index] - math.copysign(ftrl.l1, z[index])) / (
            (ftrl.beta + n[index] ** 0.5) / ftrl.alpha + ftrl.l2
        )

    for text, label in [
        ("a good text", 1),
        ("$$$ $$$ $$$ a", 0),
        ("", 1),
        ("good good text", 1),
    ] * 3:
        example = dict(zip(*features(text, 64)))
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        reference_weight(index) * value
                        for index, value in example.items()
                    )
                )
            )
            - label
        )
        for index, value in example.items():
            updated_n = n[index] + (error * value) ** 2
            z[index] += error * value - (
                updated_n**0.5 - n[index] ** 0.5
            ) / ftrl.alpha * reference_weight(index)
            n[index] = updated_n
        ftrl.learn(state, text, label)
    assert ftrl.weights(state).tolist() == pytest.approx(
        [reference_weight(index) for index in range(64)]
    )


def test_features_fitting_and_scoring_match_reference_model(spark, small_dir):
    model = train_reference_model(spark, small_dir)
    expected = {row[0]: model.score(row[1]) for row in stored(small_dir, "documents")}
    assert dict(
        collect_tuples(quality_scores(spark, small_dir), "doc_id", "score")
    ) == pytest.approx(expected, abs=1e-4)
    assert min(expected.values()) < 0.3 < max(expected.values())


def test_held_out_labels_are_predicted(spark, large_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, large_dir).collect()}
    assert len(scored) == len(stored(large_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    held_out_results = [
        (quality, scored[doc_id].predicted)
        for doc_id, quality, _ in stored(large_dir, "labels")
        if scored[doc_id].held_out
    ]
    assert (
        np.mean([predicted for quality, predicted in held_out_results if quality])
        >= 0.98
    )
    assert (
        np.mean([predicted for quality, predicted in held_out_results if not quality])
        <= 0.1
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert np.array_equal(
        quality_weights(spark, tmp_path), quality_weights(spark, sample_dir)
    )


def test_trailing_junk_lowers_quality_score(spark):
    # The junk text is synthetic.
    def generate_junk(seed, n_words):
        return generate_text(seed, n_words).replace(" ", " $$$ ")

    rows = [
        (doc_id, generate_text(doc_id, 60) if doc_id % 2 else generate_junk(doc_id, 60))
        for doc_id in range(200)
    ]
    labels = create_literal_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(200)]
    )
    weights = fit_quality_model(documents(spark, rows), labels, max_examples=120)
    unseen_docs = documents(
        spark,
        [
            (1, generate_text("new", 3000)),
            (2, f"{generate_text('new', 3000)} {generate_junk('new', 9000)}"),
        ],
    )
    assert collect_tuples(filter_by_quality_score(unseen_docs, weights), "doc_id") == [
        (1,)
    ]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (7, 1),
        (8, 1),
        (8, 1),
        (None, 1),
        (99, 0),
    ]
    weights = fit_quality_model(
        docs, add_conflicting_columns(create_literal_df(spark, LABEL_SCHEMA, labels))
    )
    scores = dict(
        collect_tuples(
            docs.select("doc_id", quality_score(spark, weights).alias("own"))
        )
    )
    assert scores[1] == scores[2] == scores[3] < 0.3 < scores[8] == scores[9]
    expected_rows = [row for row in EDGE_CASE_ROWS if scores[row[0]] >= 0.3]
    assert to_multiset(filter_by_quality_score(docs, weights)) == to_multiset(
        add_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_training_set_gives_neutral_score(spark):
    weights = fit_quality_model(
        documents(spark, []), create_literal_df(spark, LABEL_SCHEMA, [])
    )
    assert (
        documents(spark, [(1, "text")]).select(quality_score(spark, weights)).first()[0]
        == 0.5
    )
    assert filter_by_quality_score(documents(spark, []), weights).collect() == []
