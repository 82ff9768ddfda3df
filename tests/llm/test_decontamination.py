"""Tests for benchmark decontamination. All questions are synthetic."""

import random
from functools import partial
from itertools import product

import pytest

from pawledger.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from pawledger.llm.plans import benchmark_leaks
from pawledger.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    only_spark_functions,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

QUESTION_TEMPLATE = "{} buys {} {} of apples and gives {} {} to {}. How much of the fruit is left for {} at the end?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", 12, "kg", 5, "kg", "Bob", "Alice")
LONG_ITEM_WORDS = generate_text("item", 40).split()

CONTAMINATED_CASES = {
    "verbatim": ORIGINAL_QUESTION,
    "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
    "lower case": ORIGINAL_QUESTION.lower(),
    "other values": QUESTION_TEMPLATE.format(
        "Émile", "1,250.5", "pounds", "three", "pounds", "McKay", "Émile"
    ),
    "longer values": QUESTION_TEMPLATE.format(
        "Mary Ann", "twenty-five", "hours", "1/2", "hour", "Jean-Luc Roy", "Mary Ann"
    ),
    "13 words of an item": " ".join(LONG_ITEM_WORDS[20:33]),
    "interrupted": " ".join([*LONG_ITEM_WORDS[:9], "aside", *LONG_ITEM_WORDS[9:18]]),
    "a whole short item": "name the largest moon of Saturn",
    "an unspaced script": "问题如下这个三角形的面积是多少请回答",
}
SUSPECT_CASES = {
    "a trivial item": "yes it is",
    "a very short item": "define carbon fixation",
    "little but slots": "What is 20% of 300 euros?",
}
CLEAN_CASES = {
    "a name changes midway": QUESTION_TEMPLATE.format(
        "Carol", 7, "kg", 2, "kg", "Dan", "Erin"
    ),
    "two names become one": QUESTION_TEMPLATE.format(
        "Carol", 7, "kg", 2, "kg", "Carol", "Carol"
    ),
    "the unit changes midway": QUESTION_TEMPLATE.format(
        "Carol", 7, "litres", 2, "miles", "Dan", "Carol"
    ),
    "slots of other types": QUESTION_TEMPLATE.format(
        3, "Carol", "kg", "Dan", "kg", 4, 3
    ),
    "12 words of an item": " ".join(LONG_ITEM_WORDS[20:32]),
    "only figures": "9 8 7 6 5 4 3 2 1 0",
}


def benchmark(spark, texts):
    return create_literal_df(spark, "item_id long, text string", enumerate(texts))


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_detects_reworded_items_without_false_positives(spark, broadcast_rows):
    items = [
        ORIGINAL_QUESTION,
        " ".join(LONG_ITEM_WORDS),
        "Name the largest moon of Saturn.",
        "这个三角形的面积是多少",
        None,
        "",
    ]
    items += [
        "11 12 13 14 15 16 17 18 19 20",
        "Yes, it is.",
        "Define carbon fixation",
        "What is 15% of 240 dollars?",
    ]
    cases = CONTAMINATED_CASES | SUSPECT_CASES | CLEAN_CASES
    docs = documents(
        spark,
        enumerate(
            f"{generate_text(name, 30)} {text} {generate_text(text, 5)}"
            for name, text in cases.items()
        ),
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, items), broadcast_rows=broadcast_rows
    ).collect()
    leaked = {list(cases)[row.key.doc_id]: row for row in matches if row.leaked}
    assert set(leaked) == set(CONTAMINATED_CASES)
    assert {list(cases)[row.key.doc_id] for row in matches if row.suspected} == set(
        SUSPECT_CASES
    )
    assert {name for name, row in leaked.items() if row.reworded} == {
        "other values",
        "longer values",
    }
    assert (leaked["interrupted"].item_ids, leaked["interrupted"].matched_words) == (
        [1],
        18,
    )


def test_shared_boilerplate_does_not_cause_join_explosion(spark):
    short_prefix = generate_text("short instruction", 10)
    long_prefix = generate_text("long instruction", 15)
    items = [
        f"{instruction} {generate_text((instruction, n), 6)}"
        for instruction in (short_prefix, long_prefix)
        for n in range(200)
    ]
    texts = [
        f"{instruction} {generate_text(n, 9)}"
        for instruction in (short_prefix, long_prefix)
        for n in range(100)
    ]
    # The last text matches 13 words of item 7 only if the shared instruction's n-grams are also counted.
    texts += [items[205], " ".join(items[7].split()[:13])]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    expected = [(doc_id, list(range(200, 400)), 15, True) for doc_id in range(100, 201)]
    expected += [(200, [205], 21, True), (201, [7], 13, True)]
    assert (
        sorted(
            collect_tuples(matches, "key.doc_id", "item_ids", "matched_words", "leaked")
        )
        == expected
    )


def test_matches_all_items_of_a_template_regardless_of_count(spark):
    sizes = (1, 2, 31, 32, 2000)
    templates = [
        f"{{}} {generate_text(size, 5)} {{}} {generate_text(-size, 5)} {{}} {generate_text(size + 0.5, 4)}"
        for size in sizes
    ]
    items = [
        (index, template.format("Ann", n, n + 1))
        for index, template in enumerate(templates)
        for n in range(sizes[index])
    ]
    docs = documents(
        spark,
        enumerate(template.format("Mary Lou", 0.5, 0.25) for template in templates),
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, [text for _, text in items])
    )
    assert sorted(collect_tuples(matches, "key.doc_id", "n_items")) == list(
        enumerate(sizes)
    )
    expected_ids = {
        index: [item_id for item_id, item in enumerate(items) if item[0] == index]
        for index in range(len(sizes))
    }
    assert (
        dict(
            collect_tuples(
                build_contamination_report(docs, matches), "doc_id", "item_ids"
            )
        )
        == expected_ids
    )


def reference_is_contaminated(item, text):
    """Return whether at least 13 of the item's words match the text, trying every alignment. Assumes one-word slots."""

    def mask_word(word):
        return (
            "#"
            if word.isdigit()
            else (
                "unit" if word in ("kg", "tons") else "Name" if word.istitle() else word
            )
        )

    def get_substitutions(pairs, slot_type):
        return {
            (item_word, text_word)
            for item_word, text_word in pairs
            if mask_word(item_word) == slot_type
        }

    item = item.split()
    text = text.split()
    covered = set()
    for shift in range(-len(item), len(text)):
        positions, pairs = set(), set()
        for start in range(max(0, -shift), min(len(item), len(text) - shift) - 7):
            item_ngram = item[start : start + 8]
            text_ngram = text[start + shift : start + shift + 8]
            covered |= (
                set(range(start, start + 8)) if item_ngram == text_ngram else set()
            )
            if list(map(mask_word, item_ngram)) == list(map(mask_word, text_ngram)):
                positions, pairs = positions | set(
                    range(start, start + 8)
                ), pairs | set(zip(item_ngram, text_ngram))
        names, units = get_substitutions(pairs, "Name"), get_substitutions(
            pairs, "unit"
        )
        if len(names | units) == len(dict(names | units)) and len(names) == len(
            {text_word for _, text_word in names}
        ):
            covered |= positions
    return len(covered) >= 13


def test_equivalence_classes_preserve_all_brute_force_matches(spark):
    rng = random.Random(6)

    def generate_question(names, units):
        name, unit, number = (
            partial(rng.choice, values) for values in (names, units, range(2, 9))
        )
        question = QUESTION_TEMPLATE.format(
            name(), number(), unit(), number(), unit(), name(), name()
        )
        return question.replace(". How", " so how").rstrip("?")

    items = [
        generate_question(["Ann", "Ben", "Cy"], ["kg"]) + f" {generate_text(n, 4)}"
        for n in range(12)
    ]
    texts = [
        generate_question(["Ann", "Dee", "Eli"], ["kg", "tons"]).split()
        for _ in range(60)
    ]
    texts = [" ".join(words[rng.randrange(4) : rng.randint(12, 25)]) for words in texts]
    docs = documents(spark, enumerate(texts))
    report = build_contamination_report(
        docs, find_benchmark_matches(docs, benchmark(spark, items))
    ).collect()
    expected = {
        (doc, item)
        for doc, item in product(range(60), range(12))
        if reference_is_contaminated(items[item], texts[doc])
    }
    assert {
        (row.doc_id, item_id) for row in report for item_id in row.item_ids
    } == expected
    assert 10 < sum(row.contaminated for row in report) < 50


def test_recall_on_variants_with_longer_names_and_independent_numbers(spark):
    rng = random.Random(7)
    slot_values = {
        "a": ["Natalia", "Mary Ann", "Jean-Luc", "Li Na Wang"],
        "b": ["Tom", "Ana Maria", "McKay", "Émile Roy"],
        "n": [2, 2, 48, "1,250.5", "3/4", "seven", "twenty five", "3 million"],
        "u": ["kg", "miles", "hours", "euros"],
    }

    def fill_template(template):
        named_values = {slot: rng.choice(slot_values[slot]) for slot in "abu"}
        return template.format(*rng.choices(slot_values["n"], k=9), **named_values)

    def generate_template(seed):
        slots = rng.choices(["{a}", "{b}", "{}", "{} {u}"], k=rng.randint(3, 6))
        return (
            " ".join(
                f"{slot} {generate_text((seed, index), rng.randint(2, 6))}"
                for index, slot in enumerate(slots)
            )
            + "?"
        )

    templates = [generate_template(seed) for seed in range(400)]
    docs = documents(
        spark,
        (
            (doc_id, f"{generate_text(doc_id, 9)}. {fill_template(template)} Answer: 7")
            for doc_id, template in enumerate(templates)
        ),
    )
    report = build_contamination_report(
        docs,
        find_benchmark_matches(
            docs, benchmark(spark, map(fill_template, templates[:200]))
        ),
    ).collect()
    assert sum(row.item_ids == [row.doc_id] for row in report) == 200
    assert not [
        row
        for row in report
        if row.doc_id >= 200 and (row.item_ids or row.suspected_ids)
    ]


def test_sample_data_matches_substring_search(spark, sample_dir):
    items = [
        (item_id, text.upper())
        for item_id, text in sorted(stored(sample_dir, "benchmark"))
    ]
    uppercase_texts = {
        row[0]: row[1].upper() for row in stored(sample_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in uppercase_texts.items()
    }
    with only_spark_functions() as assert_no_udf:
        rows = assert_no_udf(benchmark_leaks(spark, sample_dir)).collect()
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in rows} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in rows)


def test_edge_case_rows_and_match_at_end_of_long_text(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(generate_text(7, 60_000).split()[-15:])
    items = create_literal_df(
        spark,
        "item_id long, text string",
        [(1, suffix), (1, suffix), (None, generate_text("no id", 20))],
    )
    matches = find_benchmark_matches(docs, add_conflicting_columns(items))
    report = collect_tuples(
        build_contamination_report(docs, matches), "doc_id", "matched_words"
    )
    assert to_multiset(report) == to_multiset(
        (row[0], {7: 15, None: 20}.get(row[0], 0)) for row in EDGE_CASE_ROWS
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (7, None)]
    assert to_multiset(drop_contaminated(docs, matches)) == to_multiset(
        add_conflicting_columns(documents(spark, clean_rows))
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert collect_tuples(
        build_contamination_report(
            single_doc_df, find_benchmark_matches(single_doc_df, benchmark(spark, []))
        )
    ) == [(1, False, [], 0, [])]
    assert (
        collect_tuples(
            build_contamination_report(
                empty_df,
                find_benchmark_matches(empty_df, benchmark(spark, [ORIGINAL_QUESTION])),
            )
        )
        == []
    )
