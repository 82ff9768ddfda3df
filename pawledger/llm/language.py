"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a
fixed random bipolar vector. A trigram's vector binds its letter vectors, each rotated by its position,
and a text's profile bundles (sums) its trigram vectors. A text is assigned the language whose
prototype, the bundle of its training texts, has the highest cosine similarity to the profile.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, regexp_replace, when

from pawledger.llm.batches import limit_batch_bytes, iter_chunk_slices, texts_to_buffer
from pawledger.llm.corpus import doc_id, sanitize_text
from pawledger.session import materialize_to_parquet

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_TEXTS_PER_CHUNK = 64
_LETTERS_AT_ONCE = 1 << 18
_VECTORS_AT_ONCE = 256


class LanguagePrototypes(NamedTuple):
    """The fitted languages, sorted by code point, with one unit vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguagePrototypes:
    """Fit a prototype for each non-null ``lang`` from the full text of all its documents that contain a letter.

    Trigrams are counted per language in Spark and weighted by the square root of their count, so that
    frequent words and heavily duplicated texts do not dominate. To bound the model size, more than
    ``max_languages`` distinct languages raise ``ValueError``. ``dimensions`` must be a multiple of 8.
    Duplicate rows are each counted, extra columns are ignored, and empty input yields no prototypes.
    """

    def compute_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            weights = np.ceil(np.sqrt(batch["count"].to_numpy()))[None]
            vector = _sum_trigram_vectors(
                weights, batch["trigram"].to_numpy(), dimensions
            )[0].astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": vector,
                }
            )

    partial_counts_df = (
        _select_normalized_text(docs, col("lang").cast("string"))
        .filter("lang IS NOT NULL")
        .mapInArrow(_count_trigrams, "lang string, trigram long, count long")
    )
    counts_df = materialize_to_parquet(
        partial_counts_df.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang
        for row in counts_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    partial_prototypes_df = counts_df.mapInArrow(
        compute_partial_prototypes, "lang string, axis long, value long"
    )
    prototype_table = (
        partial_prototypes_df.groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    values = prototype_table.sort_by([("lang", "ascending"), ("axis", "ascending")])[
        "value"
    ].to_numpy()
    return LanguagePrototypes(
        languages,
        _l2_normalize(values.reshape(len(languages), dimensions).astype(float)),
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``, clipped at 0.

    The prediction uses only the text, without truncation. Text that is null or has no letters is labeled ``und``
    with score 0, as is every text when there are no prototypes. Ties go to the first language. Duplicate rows
    get the same prediction and extra columns are ignored. A text needs about 12 bytes of memory per letter.
    """
    # Index 0 is the undetermined language, which is predicted only when no other language can be.
    labels = [UNDETERMINED, *prototypes.languages]
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = broadcast_vectors.value
        for batch in batches:
            offsets = texts_to_buffer(batch["letters"])[1]
            similarities = np.full((len(batch), len(labels)), -np.inf)
            for chunk in iter_chunk_slices(offsets, _LETTERS_AT_ONCE, _TEXTS_PER_CHUNK):
                similarities[chunk, 1:] = (
                    _l2_normalize(
                        compute_text_profiles(batch["letters"][chunk], vectors.shape[1])
                    )
                    @ vectors.T
                )
            similarities[np.diff(offsets) == 0] = -np.inf
            similarities = similarities.round(9)
            predictions = pa.array(labels).take(similarities.argmax(axis=1))
            scores = similarities.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return _select_normalized_text(docs, doc_id()).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's bipolar vector, packed eight signs per byte. A set bit means -1, so binding is XOR."""
    return np.frombuffer(
        hashlib.shake_128(code_point.to_bytes(4, "little")).digest(dimensions // 8),
        np.uint8,
    )


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the sum of the trigram vectors for each text."""
    profiles = np.zeros((len(texts), dimensions))
    for text_indices, trigrams in _iter_trigrams(texts):
        encoded = pa.array(trigrams).dictionary_encode()
        unique_trigrams = encoded.dictionary.to_numpy()
        counts = np.bincount(
            text_indices * len(unique_trigrams) + encoded.indices.to_numpy(),
            minlength=len(texts) * len(unique_trigrams),
        )
        profiles += _sum_trigram_vectors(
            counts.reshape(len(texts), -1).astype(np.float32),
            unique_trigrams,
            dimensions,
        )
    return profiles


def _select_normalized_text(docs: DataFrame, kept: Column) -> DataFrame:
    """Select ``kept`` and ``letters``: the lowercased words delimited by single spaces, or empty if the text has no letters."""
    limit_batch_bytes(docs.sparkSession)
    text = sanitize_text()
    normalized_text = regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return docs.select(
        kept, when(text.rlike(r"\p{L}"), normalized_text).otherwise("").alias("letters")
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in iter_chunk_slices(
            texts_to_buffer(batch["letters"])[1], _LETTERS_AT_ONCE
        ):
            for _, trigrams in _iter_trigrams(batch["letters"][chunk]):
                unique_trigrams, counts = pa.array(trigrams).value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": unique_trigrams,
                        "count": counts,
                    }
                )


def _iter_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text_indices, trigrams)`` in chunks, with each trigram's three code points packed into one integer."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    all_text_indices = np.repeat(
        np.arange(len(strings), dtype=np.int32), [len(text) for text in strings]
    )
    for start in range(0, len(code_points) - 2, _LETTERS_AT_ONCE):
        chunk = slice(start, start + _LETTERS_AT_ONCE + 2)
        letters = code_points[chunk].astype(np.int64)
        text_indices = all_text_indices[chunk]
        trigrams = (
            letters[:-2] << 2 * _CODE_POINT_BITS
            | letters[1:-1] << _CODE_POINT_BITS
            | letters[2:]
        )
        same_text_mask = text_indices[:-2] == text_indices[2:]
        yield text_indices[2:][same_text_mask], trigrams[same_text_mask]


def _sum_trigram_vectors(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        letters, inverse_indices = np.unique(
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1,
            return_inverse=True,
        )
        letter_vectors = np.array(
            [letter_vector(letter, dimensions) for letter in letters.tolist()], np.uint8
        )
        packed_vectors ^= np.roll(
            letter_vectors.reshape(-1, dimensions // 8), position, axis=1
        )[inverse_indices]

    negative_weights = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _VECTORS_AT_ONCE):
        chunk = slice(start, start + _VECTORS_AT_ONCE)
        negative_weights += weights[:, chunk] @ np.unpackbits(
            packed_vectors[chunk], axis=1
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_weights


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length. Zero vectors are left unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
