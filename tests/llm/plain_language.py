"""Unbatched reference implementation of trigram language identification, sharing no code with the library."""

import hashlib
import math
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import numpy as np

DIMENSIONS = 2048


def count_trigrams(text):
    if not any(char.isalpha() for char in text or ""):
        return Counter()
    words = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    ).split()
    padded_text = f" {' '.join(words)} "
    return Counter(zip(padded_text, padded_text[1:], padded_text[2:]))


@cache
def signs(letter, place):
    digest = hashlib.shake_128(letter.encode("utf-32-le")).digest(DIMENSIONS // 8)
    return np.roll(
        [-1 if bit == "1" else 1 for byte in digest for bit in f"{byte:08b}"], 8 * place
    )


def build_unit_vector(weights):
    vector = sum(
        weight * signs(a, 2) * signs(b, 1) * signs(c, 0)
        for (a, b, c), weight in weights.items()
    )
    return vector / math.hypot(*vector)


def reference_detect_languages(train_rows, rows):
    """Return the document id, nearest language and cosine similarity for each of ``rows``."""
    counts = defaultdict(Counter)
    for _, text, language, *_ in train_rows:
        if language is not None and (trigram_counts := count_trigrams(text)):
            counts[language].update(trigram_counts)
    prototypes = {
        language: build_unit_vector(
            {
                trigram: math.ceil(math.sqrt(count))
                for trigram, count in counts[language].items()
            }
        )
        for language in sorted(counts)
    }

    def predict_language(text):
        if not (trigram_counts := count_trigrams(text)):
            return "und", 0
        doc_vector = build_unit_vector(trigram_counts)
        best_language = max(
            prototypes, key=lambda language: prototypes[language] @ doc_vector
        )
        return best_language, max(prototypes[best_language] @ doc_vector, 0)

    return [(doc_id, *predict_language(text)) for doc_id, text, *_ in rows]
