"""Pure-Python reference implementation of the FTRL quality classifier, sharing no code with the library."""

import math
import re
from collections import Counter

import xxhash

from tests.llm.support import is_held_out, stored

ALPHA, BETA, L1, L2 = 4.0, 0.1, 0.02, 0.01
EPOCHS, LEARNERS, SLOTS = 3, 6, 2**18
NGRAM_ORDERS = (1, 2, 3)


def features(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "") or [""]
    counts = Counter({0: len(tokens)})
    for order in NGRAM_ORDERS:
        ngrams = list(zip(*(tokens[start:] for start in range(order))))
        counts[order] = len(ngrams) - len(set(ngrams))
        counts.update(map(slot_of, ngrams))
    return {index: math.sqrt(count / len(tokens)) for index, count in counts.items()}


def slot_of(gram):
    hash_value = 0
    num_reserved = 1 + len(NGRAM_ORDERS)
    for token in gram:
        hash_value = (
            hash_value * 0x9E3779B97F4A7C15 + xxhash.xxh64_intdigest(token.encode())
        ) % 2**64
    return num_reserved + (hash_value >> 32) % (SLOTS - num_reserved)


class ReferenceModel:
    def __init__(self, z=(), n=()):
        self.z, self.n = Counter(z), Counter(n)

    def weight(self, index):
        z, n = self.z[index], self.n[index]
        return (
            0
            if abs(z) <= L1
            else (math.copysign(L1, z) - z) / ((BETA + math.sqrt(n)) / ALPHA + L2)
        )

    def score(self, text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    self.weight(index) * value
                    for index, value in features(text).items()
                )
            )
        )

    def learn(self, text, label):
        error = self.score(text) - label
        for index, value in features(text).items():
            new_n = self.n[index] + (error * value) ** 2
            self.z[index] += error * value - (
                math.sqrt(new_n) - math.sqrt(self.n[index])
            ) / ALPHA * self.weight(index)
            self.n[index] = new_n


def train_reference_model(spark, data_dir):
    """Train on the labels in ``data_dir``. Spark only computes the hashes that shard and shuffle the examples."""
    texts = {row[0]: row[1] or "" for row in stored(data_dir, "documents")}
    train_rows = [
        (doc_id, quality, texts[doc_id])
        for doc_id, quality, _ in stored(data_dir, "labels")
        if not is_held_out(doc_id)
    ]
    shuffle_keys_sql = ", ".join(
        f"xxhash64({epoch}, doc_id, quality, text)" for epoch in range(EPOCHS)
    )
    train_df = spark.createDataFrame(
        train_rows, "doc_id long, quality int, text string"
    )
    examples = train_df.selectExpr(
        "*", "hash(doc_id) AS lot", f"array({shuffle_keys_sql}) AS turns"
    ).collect()

    model = ReferenceModel()
    for epoch in range(EPOCHS):
        learners = [ReferenceModel(model.z, model.n) for _ in range(LEARNERS)]
        for example in sorted(examples, key=lambda example: example.turns[epoch]):
            learners[example.lot % LEARNERS].learn(example.text, example.quality)
        model = ReferenceModel()
        for learner in learners:
            model.z.update(
                {index: value / LEARNERS for index, value in learner.z.items()}
            )
            model.n.update(
                {index: value / LEARNERS for index, value in learner.n.items()}
            )
    return model
