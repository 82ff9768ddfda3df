"""Quality rules, evaluated once into a ledger of per-document metrics and a failure bitmask.

Scanning the text is the expensive step, so it happens only once. A policy is a mask over the stored bits, so
applying a policy, comparing two versions or running per-rule ablations never rescans the text.
"""

from __future__ import annotations

from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pawledger.llm.corpus import WORD_PATTERN, doc_id, sanitize_text, words


class Rule(IntFlag):
    """Bit flag for each rule. Persisted ledgers depend on these values, so add new rules at the end."""

    TOO_SHORT = 1
    REPEATED_WORDS = 2
    SYMBOLS = 4
    DUPLICATE_LINES = 8
    WORD_LENGTH = 16
    SHOUTING = 32
    FEW_LETTERS = 64


FAILURE_CONDITIONS = {
    Rule.TOO_SHORT: "n_words < 50",
    Rule.REPEATED_WORDS: "100 * n_repeat_words > 50 * n_words",
    Rule.SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.DUPLICATE_LINES: "100 * n_dup_lines > 50 * n_lines",
    Rule.WORD_LENGTH: "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    Rule.SHOUTING: "100 * n_capitals > 60 * n_letters",
    Rule.FEW_LETTERS: "100 * n_letters < 50 * word_chars",
}

BASE_RULES = Rule.TOO_SHORT | Rule.REPEATED_WORDS

# Rules enforced by each policy version. Published versions are immutable.
POLICIES = {
    1: BASE_RULES,
    2: BASE_RULES | Rule.SYMBOLS | Rule.DUPLICATE_LINES,
    3: BASE_RULES
    | Rule.SYMBOLS
    | Rule.DUPLICATE_LINES
    | Rule.WORD_LENGTH
    | Rule.SHOUTING
    | Rule.FEW_LETTERS,
}
CURRENT_POLICY = 3


def build_rule_ledger(docs: DataFrame) -> DataFrame:
    """Return one row per input row with ``doc_id``, metrics over the full text and the ``failures`` bitmask.

    Null or empty text scores zero on every metric and fails only ``TOO_SHORT``. No shuffle is required.
    Duplicate rows are preserved, extra columns are ignored, and empty input returns an empty result. Memory
    use is linear in the size of the current document, whose word trigrams are sorted.
    """
    text = col("text")
    tokenized_df = docs.select(doc_id(), sanitize_text().alias("text")).withColumns(
        {
            "words": words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_matching_chars(text, r"[#*$%&|<>]"),
        "n_letters": _count_matching_chars(text, r"[\p{L}\p{M}]"),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": when(
            size("words") > 3, _count_repeated_trigram_words(col("words"))
        ).otherwise(0),
    }
    metrics_df = tokenized_df.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failure_bits = (
        expr(condition).cast("long") * rule.value
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return metrics_df.withColumn("failures", sum(failure_bits))


def fails_any(rules: Rule) -> Column:
    """Return a boolean column that is true if a ledger row failed any of the given rules."""
    return col("failures").bitwiseAND(rules.value) != 0


def apply_policy(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag that is true for documents that pass it."""
    return ledger.withColumns(
        {"policy": lit(version), "kept": ~fails_any(POLICIES[version])}
    )


def compute_ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and rule, count the failing documents and the documents and words only that rule rejects.

    The ledger is pre-aggregated to one row per failure bitmask. An empty ledger returns an empty result.
    """
    bitmask_counts_df = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = array(
        *(
            struct(*map(lit, (version, rules.value, rule.name.lower(), rule.value)))
            for version, rules in POLICIES.items()
            for rule in rules
        )
    )
    policy_failures = col("failures").bitwiseAND(col("mask"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_counts_df.select(
            "*", inline(policy_rules).alias("policy", "mask", "rule", "bit")
        )
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", policy_failures == 0).alias("kept_documents"),
            sum_if("documents", policy_failures.bitwiseAND(col("bit")) != 0).alias(
                "failed_documents"
            ),
            sum_if("documents", policy_failures == col("bit")).alias(
                "regained_documents"
            ),
            sum_if("words", policy_failures == col("bit")).alias("regained_words"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_version: int, new_version: int
) -> DataFrame:
    """Count documents and words, grouped by whether each of the two policy versions keeps them."""
    kept_flags = (~fails_any(POLICIES[old_version])).alias("kept_before"), (
        ~fails_any(POLICIES[new_version])
    ).alias("kept_after")
    return ledger.groupBy(*kept_flags).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the word positions covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, and each matching pair contributes six word positions.
    """

    def build_trigram(start: Column) -> Column:
        return struct(
            concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2]).alias(
                "words"
            ),
            start.alias("at"),
        )

    def get_matched_positions(left: Column, right: Column) -> Column:
        positions = array(
            *(
                trigram["at"] + offset
                for trigram in (left, right)
                for offset in range(3)
            )
        )
        return when(left["words"] == right["words"], positions)

    def count_matched_positions(trigrams: Column) -> Column:
        matched_positions = zip_with(
            trigrams, F.slice(trigrams, 2, size(trigrams)), get_matched_positions
        )
        return size(array_distinct(flatten(array_compact(matched_positions))))

    # Pass the sorted array as a lambda argument so it is evaluated once rather than at every reference.
    sorted_trigrams = sort_array(
        transform(sequence(lit(0), size(tokens) - 3), build_trigram)
    )
    return transform(array(sorted_trigrams), count_matched_positions)[0]
