"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

from pawledger.llm.identifiers import SeedMatcher, find_base_spans, mentions
from pawledger.llm.pii import detect_pii, redact
from pawledger.llm.plans import personal_data
from pawledger.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_values(result, texts):
    return {
        row.key.doc_id: [
            (span.kind, texts[row.key.doc_id][span.start : span.end], span.base)
            for span in row.spans
        ]
        for row in result.documents.collect()
    }


def test_base_spans_match_reference_on_random_text():
    fragments = [
        *"@@...--+ ()_%aé0159",
        "a.b",
        "x@y.z",
        "1.2.3",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    rng = random.Random(2)
    for _ in range(40_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_base_spans(text) == reference_spans(text), text


def test_sample_report_matches_reference(spark, sample_dir):
    report = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    for doc_id, text, *_ in stored(sample_dir, "documents"):
        spans = sorted(reference_spans(text or ""), key=lambda span: span[0])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        row = report.pop(doc_id)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            [span[2] for span in spans].count(k) for k in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not report


def test_bootstrapping_learns_new_identifiers_and_patterns_iteratively(spark):
    local_numbers = [f"0171 555 01{i:02d}" for i in range(10)]
    phrases = [f"ring me on +44 20 7946 0{i:03d}" for i in range(40)]
    phrases += [f"ring me on {number}" for number in local_numbers] + [
        f"Handy: {number}" for number in local_numbers
    ]
    phrases += ["Handy: 0160-5550999", "we sold 1234567 items", "see 0160-5550999"]
    texts = [
        f"{generate_text(phrase, 4)} {phrase} {generate_text(phrase[::-1], 4)}"
        for phrase in phrases
    ]
    docs = documents(spark, enumerate(texts))

    partial_result = detect_pii(docs, iterations=1)
    partial_spans = collect_detected_values(partial_result, texts)
    assert not partial_result.converged
    assert partial_spans[0] == [("phone", "+44 20 7946 0000", True)]
    assert partial_spans[40] == partial_spans[50] == [("phone", "0171 555 0100", False)]
    assert partial_spans[60] == []

    result = detect_pii(docs)
    spans = collect_detected_values(result, texts)
    assert [spans[60], spans[61]] == [[("phone", "0160-5550999", False)], []]
    assert spans[62] == [("phone", "0160-5550999", False)] and result.converged
    assert {("ring me on <>", "phone"), ("handy : <>", "phone")} <= set(
        collect_tuples(result.patterns, "pattern", "kind")
    )


def test_custom_seeds_add_a_kind_but_duplicates_and_ambiguous_contexts_yield_no_patterns(
    spark,
):
    texts = [f"chip number CH-{i:05d}" for i in range(9)] + [
        "write to ann@example.org"
    ] * 30
    texts += [f"the 10.0.0.{i}" for i in range(9)] + [
        f"the u{i}@example.org" for i in range(9)
    ]
    texts += ["write to room4711", "the model-9000"]
    chip_seeds = [("chip", f"ch-{i:05d}") for i in range(8)]
    seeds = create_literal_df(
        spark, "kind string, value string", [*chip_seeds, ("chip", None)]
    )
    spans = collect_detected_values(
        detect_pii(documents(spark, enumerate(texts)), seeds), texts
    )
    assert spans[8] == [("chip", "CH-00008", False)]
    assert spans[len(texts) - 2] == spans[len(texts) - 1] == []


def reference_bootstrap(texts):
    """Return the spans that bootstrapping adds to each text, computed in pure Python."""
    mentions_by_doc = [mentions(text, SeedMatcher()) for text in texts]
    instances_by_pattern = defaultdict(set)
    for mention in (
        mention for doc_mentions in mentions_by_doc for mention in doc_mentions
    ):
        for pattern in mention["patterns"]:
            instances_by_pattern[pattern].add(mention["instance"])
    known = {
        mention["instance"]: (1.0, mention["kind"])
        for doc_mentions in mentions_by_doc
        for mention in doc_mentions
        if mention["kind"]
    }
    while True:
        trusted_patterns = {}
        for pattern, instances in instances_by_pattern.items():
            evidence = Counter()
            for confidence, kind in (
                known.get(instance, (0.25, None)) for instance in instances
            ):
                evidence[kind] += confidence
            scores = [
                (weight / (evidence.total() + 2), kind)
                for kind, weight in evidence.items()
                if kind
            ]
            trusted_patterns |= {pattern: score for score in scores if score[0] >= 0.75}
        inferred = {
            instance: trusted_patterns[p]
            for p in sorted(trusted_patterns, key=trusted_patterns.get)
            for instance in instances_by_pattern[p]
        }
        if inferred.keys() <= known.keys():
            break
        known = inferred | known
    return {
        (doc_id, mention["start"], mention["end"], known[mention["instance"]][1])
        for doc_id, doc_mentions in enumerate(mentions_by_doc)
        for mention in doc_mentions
        if not mention["kind"]
        and mention["instance"] in known
        and (mention["distinctive"] or trusted_patterns.keys() & mention["patterns"])
    }


def test_injected_identifiers_match_reference_bootstrap_without_false_positives(spark):
    rng = random.Random(4)
    texts = []
    injected_spans = set()

    def fill_random_digits(template):
        return re.sub("#", lambda _: rng.choice("123456789"), template)

    contexts = {
        "phone": ["call me on {}", "tel: {}", "{} (mobile"],
        "email": ["write to {}", "contact {} today"],
    }
    base_formats = {"phone": "+44 ## #### ###", "email": "user####@example.org"}
    unseen_formats = {
        "phone": ["0### ### ####", "(0##) ###-####", "###-####"],
        "email": ["u####@mailhost", "ann_###"],
    }
    for doc_id in range(600):
        kind = rng.choice(list(contexts))
        value = fill_random_digits(
            base_formats[kind] if doc_id % 3 else rng.choice(unseen_formats[kind])
        )
        non_pii = fill_random_digits(
            rng.choice(
                ["released on 20##-0#-1#", "a prize of ###### dollars", "model XK-####"]
            )
        )
        texts.append(
            f"{generate_text(doc_id, 3)} {rng.choice(contexts[kind]).format(value)} {generate_text(-doc_id, 3)} {non_pii}"
        )
        start = texts[-1].index(value)
        injected_spans |= (
            set() if doc_id % 3 else {(doc_id, start, start + len(value), kind)}
        )
    # The date, amount and part number share their digits with a detected IP address or short phone number, but are not PII.
    texts += [
        "at 20.24.11.15 or 100.0.0.0",
        "on 2024-11-15 we paid 100000",
        "tel: 555-1234",
        "part 555-1234",
    ]
    rows = detect_pii(documents(spark, enumerate(texts))).documents.collect()
    added_spans = {
        (row.key.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.base
    }
    assert (
        added_spans
        == reference_bootstrap(texts)
        == injected_spans | {(602, 5, 13, "phone")}
    )


def test_seeds_in_any_format_are_matched_and_bootstrap_new_names(spark):
    names = [
        f"{first} {last}"
        for first in ("Alice", "Bo", "Émile")
        for last in ("Smith", "Rao", "Lee")
    ]
    texts = [f"Patient {name} came in." for name in [*names, "Kim Novak"]]
    texts += [
        "Ask ALICE  SMITH or New York",
        "tag a1b2, not a1b23 or xa1b2",
        "by van der Berg",
    ]
    seed_rows = [
        *(("name", name) for name in [*names, "van der Berg"]),
        ("tag", "A1B2"),
        ("badge", "A1B2"),
        (None, "in"),
    ]
    seeds = create_literal_df(spark, "kind string, value string", seed_rows)
    result = detect_pii(documents(spark, enumerate(texts)), seeds)
    assert [
        spans
        for doc_id, spans in sorted(collect_detected_values(result, texts).items())
        if doc_id >= len(names)
    ] == [
        [("name", "Kim Novak", False)],
        [("name", "ALICE  SMITH", False)],
        [("badge", "a1b2", False)],
        [("name", "van der Berg", False)],
    ]


def test_contexts_use_whole_tokens_and_long_number_sequences_scan_in_linear_time():
    word = "x" * 100
    assert (
        f"{word} <>"
        in mentions(f"{word}{' ' * 100}AB-1234", SeedMatcher())[0]["patterns"]
    )
    start_time = time.process_time()
    for separator in " .-":
        mentions(f"12{separator}" * 350_000 + "12kg", SeedMatcher())
    assert time.process_time() - start_time < 60


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    pii_rows = [(20, "🙂 a@b.example or +4222222222222!")] * 2 + [(None, "at 10.0.0.1")]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + pii_rows))
    result = detect_pii(docs)
    assert result.documents.count() == len(EDGE_CASE_ROWS) + 3
    spans = result.documents.filter("key.doc_id = 20").first().spans
    assert [span[:3] for span in spans] == [
        (2, 13, "email"),
        (17, 31, "phone"),
        (18, 31, "card"),
    ]
    redacted_rows = [(20, "🙂 [email] or [phone]!")] * 2 + [(None, "at [ip]")]
    assert to_multiset(redact(docs, result)) == to_multiset(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + redacted_rows))
    )


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).documents.collect() == []
