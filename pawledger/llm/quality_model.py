"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). In each epoch several
tasks train on their own shard of the examples, and Spark averages their updates
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from pawledger.llm.batches import limit_batch_bytes, strings
from pawledger.llm.corpus import doc_id, sanitize_text
from pawledger.session import materialize_to_parquet

KEEP_THRESHOLD = 0.3
MAX_NGRAM_ORDER = 3

_TOKEN_RE = re.compile(r"\w+|[^\w\s]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Slot 0 is the intercept. Slots 1 to MAX_NGRAM_ORDER count the text's repeated n-grams of each order.
_FIRST_HASHED_SLOT = MAX_NGRAM_ORDER + 1
# Deltas are summed as integer multiples of this step, so the result does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-32


class Ftrl(NamedTuple):
    """FTRL learning rate (``alpha``, ``beta``) and regularization. A state's rows are the paper's ``z`` and ``n``."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(self, state: np.ndarray, text: str, label: int) -> None:
        slots, values = features(text, state.shape[1])
        z, n = active_state = state[:, slots]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, slots] = z + gradient - sigma * weights, n + gradient**2


def features(text: str, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse features as distinct slots and values, where a value is ``sqrt(count / token count)``.

    Runs of punctuation count as tokens, and case is preserved. A text with no tokens is treated as one empty token.
    """
    tokens = np.fromiter(
        map(xxhash.xxh64_intdigest, map(str.encode, _TOKEN_RE.findall(text) or [""])),
        np.uint64,
    )
    ngrams = tokens
    hashed_slots = []
    repeat_counts = []
    for order in range(1, MAX_NGRAM_ORDER + 1):
        sorted_ngrams = np.sort(ngrams)
        repeat_counts.append(np.count_nonzero(sorted_ngrams[1:] == sorted_ngrams[:-1]))
        hashed_slots.append(
            (ngrams >> np.uint64(32)).astype(np.uint32)
            % (dimensions - _FIRST_HASHED_SLOT)
        )
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + tokens[order:]
    slots, counts = np.unique(np.concatenate(hashed_slots), return_counts=True)
    values = np.sqrt(
        np.concatenate([[len(tokens)], repeat_counts, counts]) / len(tokens)
    )
    return (
        np.concatenate([np.arange(_FIRST_HASHED_SLOT), slots + _FIRST_HASHED_SLOT]),
        values,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 1 << 18,
    epochs: int = 3,
    num_learners: int = 6,
    ftrl: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit the model weights on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the labeled documents' full texts.

    At most ``max_examples`` labels are sampled by a hash of their id, so the same rows always give the
    same model. Other label values and labels without a document are ignored, and rows are deduplicated.
    With no examples, all weights are zero and every text scores 0.5.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    valid_labels = (
        labels.select(doc_id(), col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_examples)
    )
    examples = texts.join(
        broadcast(materialize_to_parquet(sampled_labels)), "doc_id"
    ).distinct()
    shards = materialize_to_parquet(
        examples.withColumn("learner", pmod(F.hash("doc_id"), num_learners))
    )

    state = np.zeros((2, dimensions))
    for epoch in range(epochs):
        shuffled = shards.withColumn(
            "turn", xxhash64(lit(epoch), "doc_id", "quality", "text")
        )
        state += (
            _sum_state_deltas(
                shuffled.repartitionByRange(num_learners, "learner"), state, ftrl
            )
            / num_learners
        )
    return ftrl.weights(state)


def quality_score(spark: SparkSession, weights: np.ndarray) -> Column:
    """Return the probability that a row's full ``text`` is high quality. A null text is scored as an empty one."""
    limit_batch_bytes(spark)
    weights_bc = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = weights_bc.value
        sparse_features = (features(text, len(model)) for text in strings(texts))
        return pa.array(
            _sigmoid(
                np.array([model[slots] @ values for slots, values in sparse_features])
            ),
            pa.float64(),
        )

    return score(sanitize_text())


def filter_by_quality_score(
    docs: DataFrame, weights: np.ndarray, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Rows are scored independently, without a shuffle.

    Duplicate rows are kept or dropped together, and other columns may have any names. Scoring a text uses about
    100 bytes of memory per token.
    """
    return docs.filter(quality_score(docs.sparkSession, weights) >= threshold)


def _sum_state_deltas(shards: DataFrame, state: np.ndarray, ftrl: Ftrl) -> np.ndarray:
    """Train each learner for one epoch starting from ``state``, and return the sum of their state deltas."""
    state_bc = shards.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, shard in groupby(examples, itemgetter("learner")):
            local_state = state_bc.value.copy()
            for example in shard:
                ftrl.learn(local_state, example["text"], example["quality"])
            z, n = np.rint((local_state - state_bc.value) / _QUANTIZATION_STEP).astype(
                np.int64
            )
            slots = np.flatnonzero(z)
            yield pa.record_batch({"slot": slots, "z": z[slots], "n": n[slots]})

    deltas = shards.sortWithinPartitions("learner", "turn").mapInArrow(
        train_partition, "slot long, z long, n long"
    )
    slot_sums = (
        deltas.groupBy("slot")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    state_bc.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, slot_sums["slot"].to_numpy()] = (
        slot_sums["z"].to_numpy(),
        slot_sums["n"].to_numpy(),
    )
    return total_delta * _QUANTIZATION_STEP


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
