"""Tests for rule-based quality filtering. The junk texts are synthetic."""

import random
import unicodedata
from collections import Counter

import duckdb

from pawledger.llm.corpus import read_table
from pawledger.llm.plans import RULE_VERDICTS_SQL_FILE, rule_ablations, rule_verdicts
from pawledger.llm.quality_rules import (
    POLICIES,
    Rule,
    compute_ablations,
    apply_policy,
    compare_policies,
    build_rule_ledger,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    stored,
    split_words,
)
from tests.support import to_multiset, collect_tuples

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CASES = {
    generate_text(0, 50): Rule(0),
    generate_text(1, 49): Rule.TOO_SHORT,
    f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}": Rule(0),
    f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}": Rule.REPEATED_WORDS,
    generate_text(4, 60) + "#" * 7: Rule.SYMBOLS,
    generate_text(5, 60) + "\nmenu" * 4: Rule.DUPLICATE_LINES,
    generate_text(6, 60) + "x" * 900: Rule.WORD_LENGTH,
    generate_text(7, 60).upper() + "|" * 7: Rule.SHOUTING | Rule.SYMBOLS,
    " ".join(map(str, range(100, 160))): Rule.FEW_LETTERS,
}


def compute_metrics_with_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(RULE_VERDICTS_SQL_FILE.read_text()).fetchall()


def reference_ledger_entry(text):
    """Return the text's metrics in ledger column order, followed by its failure bitmask."""
    words = split_words(text)
    characters = "".join(words)
    category_counts = Counter(map(unicodedata.category, characters))
    n_letters = sum(
        count for category, count in category_counts.items() if category[0] in "LM"
    )
    n_symbols = sum(map(characters.count, "#*$%&|<>"))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_dup_lines = len(lines) - len(set(lines))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = {
        Rule.TOO_SHORT: len(words) < 50,
        Rule.REPEATED_WORDS: 2 * n_repeat_words > len(words),
        Rule.SYMBOLS: 10 * n_symbols > len(words),
        Rule.DUPLICATE_LINES: 2 * n_dup_lines > len(lines),
        Rule.WORD_LENGTH: not 2 * len(words) <= len(characters) <= 15 * len(words),
        Rule.SHOUTING: 5 * category_counts["Lu"] > 3 * n_letters,
        Rule.FEW_LETTERS: 2 * n_letters < len(characters),
    }
    failure_mask = sum(rule.value for rule in Rule if failed[rule])
    return (
        len(words),
        len(characters),
        n_symbols,
        n_letters,
        category_counts["Lu"],
        len(lines),
        n_dup_lines,
        n_repeat_words,
        failure_mask,
    )


def test_ledger_matches_reference(spark, small_dir):
    rows = [*stored(small_dir, "documents"), *EDGE_CASE_ROWS, *enumerate(CASES)]
    assert to_multiset(build_rule_ledger(documents(spark, rows))) == to_multiset(
        (row[0], *reference_ledger_entry(row[1])) for row in rows
    )


def test_ablations_match_refiltering_without_each_rule(spark, sample_dir):
    entries = [
        reference_ledger_entry(row[1]) for row in stored(sample_dir, "documents")
    ]

    def get_retained_word_counts(rules):
        return [entry[0] for entry in entries if not entry[-1] & rules]

    expected = []
    for version, rules in POLICIES.items():
        for rule in rules:
            baseline = get_retained_word_counts(rules)
            ablated = get_retained_word_counts(rules ^ rule)
            recovered = len(ablated) - len(baseline), sum(ablated) - sum(baseline)
            expected.append(
                (
                    version,
                    rule.name.lower(),
                    len(baseline),
                    len(entries) - len(get_retained_word_counts(rule)),
                    *recovered,
                )
            )
    assert to_multiset(rule_ablations(spark, sample_dir)) == to_multiset(expected)


def test_sample_verdicts_match_sql_and_quality_labels(spark, sample_dir):
    rows = rule_verdicts(spark, sample_dir).collect()
    assert to_multiset(rows) == to_multiset(
        compute_metrics_with_sql(read_table(spark, sample_dir, "documents"))
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {row[0]: row[1] for row in stored(sample_dir, "labels")}
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_random_and_edge_case_texts_match_sql(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\r", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(2000)]
    docs = documents(spark, enumerate(texts + [row[1] for row in EDGE_CASE_ROWS]))
    expected = [(*row[:6], row[8]) for row in compute_metrics_with_sql(docs)]
    assert to_multiset(
        collect_tuples(build_rule_ledger(docs), *METRIC_COLUMNS, "failures")
    ) == to_multiset(expected)


def test_each_rule_sets_its_bit_and_policies_are_bitmasks(spark):
    ledger = build_rule_ledger(documents(spark, enumerate(CASES)))
    assert not uses_python_udf(ledger)
    assert sorted(collect_tuples(ledger, "doc_id", "failures")) == list(
        enumerate(CASES.values())
    )
    assert [
        apply_policy(ledger, version).filter("kept").count() for version in (1, 2, 3)
    ] == [7, 4, 2]
    changes = collect_tuples(
        compare_policies(ledger, 2, 3), "kept_before", "kept_after", "documents"
    )
    assert to_multiset(changes) == to_multiset(
        [(True, True, 2), (True, False, 2), (False, False, 5)]
    )

    ablations = {row[:2]: row[2:] for row in collect_tuples(compute_ablations(ledger))}
    assert len(ablations) == 2 + 4 + 7
    assert ablations[2, "symbols"] == (4, 2, 2, 120)
    assert ablations[3, "symbols"] == (2, 2, 1, 60)
    assert ablations[3, "shouting"] == (2, 1, 0, 0)


def test_each_edge_case_row_gets_a_ledger_row(spark):
    ledger = build_rule_ledger(make_edge_case_documents(spark)).collect()
    assert to_multiset((row.doc_id,) for row in ledger) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert {row[1:] for row in ledger if row.doc_id in (1, 2, 3)} == {
        (0,) * 8 + (Rule.TOO_SHORT,)
    }


def test_empty_input(spark):
    ledger = build_rule_ledger(documents(spark, []))
    assert apply_policy(ledger).collect() == compute_ablations(ledger).collect() == []
