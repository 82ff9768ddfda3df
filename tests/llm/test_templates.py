"""Tests for template extraction. The phrases are synthetic."""

from pyspark.sql.functions import col

from pawledger.llm.templates import (
    NAME,
    NUMBER,
    NUMBER_WORDS,
    SLOTS,
    UNIT,
    extract_words_and_templates,
)
from tests.llm.support import documents

SLOT_CASES = {
    "tenant sixé été naïve iPhone": [
        (word, None) for word in ("tenant", "sixé", "été", "naïve", "iphone")
    ],
    "٤٢ or 1,250.5km": [
        ("٤٢", NUMBER),
        ("or", None),
        ("1,250.5", NUMBER),
        ("km", UNIT),
    ],
    "Émile Roy\towes\u00a0Twenty-five €": [
        ("émile roy", NAME),
        ("owes", None),
        ("twenty five", NUMBER),
        ("€", UNIT),
    ],
    "abc面积 NASA": [("abc", None), ("面", None), ("积", None), ("nasa", None)],
} | {
    variant: [(word, NUMBER)]
    for word in NUMBER_WORDS
    for variant in (word, word.upper())
}


def test_each_token_has_normalized_text_and_slot_type(spark):
    def get_token_slots(row):
        return [
            (text, symbol if symbol in SLOTS else None)
            for text, symbol in zip(row.folded, row.template)
        ]

    rows = extract_words_and_templates(
        documents(spark, list(enumerate(SLOT_CASES))), col("text")
    ).collect()
    assert {row.text: get_token_slots(row) for row in rows} == SLOT_CASES
