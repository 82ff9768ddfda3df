import zlib

import numpy as np
import pyarrow as pa
import pytest

from pawledger.llm import language
from pawledger.llm.language import fit_prototypes, identify_language
from pawledger.llm.plans import document_languages
from tests.llm.plain_language import reference_detect_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    is_held_out,
    make_edge_case_documents,
    stored,
)
from tests.support import to_multiset, collect_tuples


def reference_profile(text, dimensions):
    def encode_letter(letter, shift):
        return np.roll(
            1
            - 2
            * np.unpackbits(language.letter_vector(ord(letter), dimensions)).astype(
                int
            ),
            8 * shift,
        )

    trigram_vectors = (
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in zip(text, text[1:], text[2:])
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_profile_is_sum_of_trigram_vectors_regardless_of_batch_size(monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 7)
    monkeypatch.setattr(language, "_VECTORS_AT_ONCE", 3)
    texts = [" the cat and the hat ", "", " a ", "ab", " größe 𝒳 日本語 ", " abc cba "]
    assert language.compute_text_profiles(pa.array(texts), 64).tolist() == [
        reference_profile(text, 64).tolist() for text in texts
    ]


def assert_predictions_match(actual, expected):
    assert to_multiset((row.doc_id, row.lang_pred) for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {row[0]: row[2] for row in expected}, abs=1e-8
    )


def test_training_and_prediction_match_reference(spark, small_dir):
    rows = stored(small_dir, "documents")
    expected = reference_detect_languages(
        [row for row in rows if not is_held_out(row[0])], rows
    )
    assert_predictions_match(document_languages(spark, small_dir).collect(), expected)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row[0]: row[2] for row in stored(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    training_rows = [
        (1, "the quick brown fox", "en"),
        (2, "быстрая бурая лиса", "ru"),
        (3, "быстрая бурая лиса", "be"),
    ]
    prototypes = fit_prototypes(documents(spark, training_rows))
    test_rows = [
        (1, "the fox " * 500 + "БУРАЯ ЛИСА " * 5000, "en"),
        (2, "Quick!", "ru"),
    ]
    predictions = identify_language(documents(spark, test_rows), prototypes)
    assert sorted(collect_tuples(predictions, "doc_id", "lang_pred")) == [
        (1, "be"),
        (2, "en"),
    ]
    with pytest.raises(ValueError, match="more than 2"):
        fit_prototypes(documents(spark, training_rows), max_languages=2)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    prototypes = fit_prototypes(docs)
    assert prototypes.languages == ["de", "en", "fr"]
    rows = identify_language(docs, prototypes).collect()
    assert_predictions_match(
        rows, reference_detect_languages(EDGE_CASE_ROWS, EDGE_CASE_ROWS)
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (-11, 0),
    }


def test_empty_training_set_predicts_undetermined(spark):
    prototypes = fit_prototypes(documents(spark, []))
    assert collect_tuples(
        identify_language(documents(spark, [(1, "words")]), prototypes)
    ) == [(1, "und", 0)]
    assert identify_language(documents(spark, []), prototypes).collect() == []
