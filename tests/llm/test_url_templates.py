"""Tests for URL template filtering. The sites and URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from pawledger.llm.plans import URL_RULES, url_verdicts
from pawledger.llm.url_templates import build_template_tree
from pawledger.llm.urls import label_pages
from pawledger.operators.frames import create_literal_df
from tests.llm.support import (
    only_spark_functions,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

# Maps each URL template to the probability that a page under it is junk.
URL_TEMPLATE_RATES = {
    "shop.example/item/{number}.html": 0.03,
    "shop.example/guide/{word}": 0.03,
    "shop.example/tag/{word}": 0.97,
    "shop.example/search/{word}/{number}": 0.97,
    "forum.example/{word}/post/{number}": 0.03,
    "forum.example/{word}/login": 0.97,
    "wiki.example/tag/{word}": 0.03,
    "wiki.example/a/b/c/{hash}": 0.03,
    "wiki.example/a/b/c/{hash}/edit": 0.97,
    "farm.example/{word}": 1.0,
}


def generate_crawl(seed, size):
    rng = random.Random(seed)
    for template in rng.choices(list(URL_TEMPLATE_RATES), k=size):
        values = {
            "number": rng.randrange(10**6),
            "word": generate_text(rng.random(), 1),
        }
        url = "https://" + template.format(**values, hash=f"{rng.getrandbits(80):020x}")
        yield url, rng.random() < URL_TEMPLATE_RATES[template], URL_TEMPLATE_RATES[
            template
        ] > 0.5


def labelled(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, "url string, junk boolean", [row[:2] for row in rows])
    ).repartition(3)


def parts(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), path


def reference_templates(labels):
    """Return the template and purity of each labelled URL by recursively building its host's tree."""
    votes, assignments = defaultdict(list), {}
    for url, is_junk, _ in labels:
        votes[parts(url)].append(is_junk)
    is_junk = {
        url_key: 2 * sum(url_votes) >= len(url_votes)
        for url_key, url_votes in votes.items()
    }

    def count_total_and_junk(url_keys):
        return len(url_keys), sum(map(is_junk.get, url_keys))

    def has_similar_junk_rate(left, right):
        pooled_rate = (left[1] + right[1]) / (left[0] + right[0])
        standard_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / left[0] + 1 / right[0])
        )
        return abs(left[1] / left[0] - right[1] / right[0]) <= 1.96 * standard_error

    def build_subtree(url_keys, template, prior):
        n_urls, n_junk = count_total_and_junk(url_keys)
        purity = (n_junk + 4 * prior) / (n_urls + 4)
        depth = template.count("/")
        assignments.update(dict.fromkeys(url_keys, (template, purity)))
        if n_urls < 10 or n_junk in (0, n_urls) or template.endswith("/"):
            return
        normalized_paths = [
            re.findall("[^/]+", re.sub("[0-9a-f]{16,}|[0-9]+", "#", path))
            for _, path in url_keys
        ]
        segments = [
            "".join(path_segments[depth : depth + 1])
            for path_segments in normalized_paths
        ]
        branches = defaultdict(list)
        for url_key, segment in zip(url_keys, segments):
            branches[segment if segments.count(segment) >= 5 else "*"].append(url_key)
        branch_counts = {
            segment: count_total_and_junk(branch_keys)
            for segment, branch_keys in branches.items()
        }
        for name in ("{good}", "{junk}"):
            candidates = {
                segment: counts
                for segment, counts in branch_counts.items()
                if (2 * counts[1] >= counts[0]) == (name == "{junk}")
            }
            similar_segments = [
                segment
                for segment in candidates
                if has_similar_junk_rate(candidates[segment], max(candidates.values()))
            ]
            if len(similar_segments) > 1:
                branches[name] = [
                    url_key
                    for segment in similar_segments
                    for url_key in branches.pop(segment)
                ]
        for name, branch_keys in branches.items():
            build_subtree(branch_keys, f"{template}/{name}", purity)

    for host in {host for host, _ in is_junk}:
        build_subtree(
            [url_key for url_key in is_junk if url_key[0] == host],
            "",
            (sum(is_junk.values()) + 1) / (len(is_junk) + 2),
        )
    return assignments


@pytest.fixture(scope="module")
def tree(spark):
    return build_template_tree(labelled(spark, generate_crawl(1, 800)))


def test_tree_matches_recursive_reference(spark, tree):
    expected = reference_templates(generate_crawl(1, 800))
    actual = collect_tuples(
        tree.judge(labelled(spark, generate_crawl(1, 800))),
        "host",
        "path",
        "template",
        "purity",
    )
    assert to_multiset(actual) == to_multiset(
        (*parts(url), *expected[parts(url)]) for url, _, _ in generate_crawl(1, 800)
    )


def test_unseen_urls_get_the_verdict_of_their_template(spark, tree):
    unseen_rows = list(generate_crawl(2, 500))
    verdicts = dict(
        collect_tuples(tree.judge(labelled(spark, unseen_rows)), "row.url", "verdict")
    )
    assert verdicts == {
        url: "block" if mostly_junk else "allow" for url, _, mostly_junk in unseen_rows
    }


def test_variable_segments_are_wildcards_and_similar_branches_merge(tree):
    branches = set(collect_tuples(tree.templates(), "host", "template", "segment"))
    assert {
        ("shop.example", "/{junk}", "tag"),
        ("shop.example", "/{junk}", "search"),
    } <= branches
    assert {
        ("forum.example", "/*/login", "login"),
        ("wiki.example", "/a/b/c/#/edit", "edit"),
    } <= branches


def test_salted_join_matches_broadcast_join(spark):
    labels = labelled(
        spark,
        [
            row
            for row in generate_crawl(1, 300)
            if "/item/" in row[0] or "shop.example/tag" in row[0]
        ],
    )
    broadcast, salted = (
        to_multiset(build_template_tree(labels, broadcast_rows=threshold).judge(labels))
        for threshold in (1000, 0)
    )
    assert salted == broadcast


def test_sparse_or_duplicate_labels_do_not_block_a_host(spark):
    rows = [("http://small.example/a", True)] * 50 + [("http://small.example/b", None)]
    rows += [(f"http://large.example/{n}", False) for n in range(20)]
    pages = labelled(
        spark, [("http://small.example/a", None), ("http://unknown.example/", None)]
    )
    verdicts_df = (
        build_template_tree(labelled(spark, rows)).judge(pages).orderBy("host")
    )
    assert collect_tuples(verdicts_df, "purity", "verdict") == [
        (pytest.approx((1 + 4 * 2 / 23) / 5), "allow"),
        (None, "allow"),
    ]


def test_rules_apply_to_edge_case_urls_without_labels(spark):
    deep_path = "/x" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://a.example.net": ("a.example.net", "", None, "allow"),
        "http://NET/?to=http://x.org/fr/": ("net", "/", "net/", "block"),
        "http://É.Example.NET/en/A#b/c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/\n": ("example.net", "/EN/\n", "net/", "block"),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        f"://example.com/de{deep_path}": (
            "example.com",
            f"/de{deep_path}",
            "example.com/de/",
            "block",
        ),
    }
    tree = build_template_tree(labelled(spark, []))
    pages = labelled(spark, [(url, None) for url in cases] * 2)
    actual = collect_tuples(
        tree.judge(pages, URL_RULES), "row.url", "host", "path", "rule", "verdict"
    )
    assert to_multiset(actual) == to_multiset(
        [(url, *case) for url, case in cases.items()] * 2
    )
    allowed_rows = [
        (url, None) for url, case in cases.items() if case[3] == "allow"
    ] * 2
    assert to_multiset(tree.allowed(pages, URL_RULES)) == to_multiset(
        labelled(spark, allowed_rows)
    )
    assert tree.judge(labelled(spark, [])).isEmpty()


def test_pages_are_labelled_by_visible_text(spark):
    text = generate_text(1, 50)
    cases = [
        ("http://a.example/alphabet", f"<p>{text}</p>", False),
        (
            "http://a.example/1",
            f"<script>'</p>' {text}</script><!-- {text} --><p>Gone</p>",
            True,
        ),
        ("http://a.example/2", "<!--" * 50_000, True),
        ("http://Free-Bets.example/", text, True),
        (None, None, None),
    ]
    pages = create_literal_df(
        spark, "url string, html string", [case[:2] for case in cases]
    )
    assert collect_tuples(label_pages(pages), "junk") == [case[2:] for case in cases]


def test_sample_verdicts_follow_rules_and_otherwise_block_only_spam_sites(
    spark, sample_dir
):
    with only_spark_functions() as check_plan:
        rows = {
            row.page_id: row
            for row in check_plan(url_verdicts(spark, sample_dir)).collect()
        }
    rule_match_counts = Counter()
    for page_id, url, _ in stored(sample_dir, "pages"):
        (host, path), row = parts(url), rows.pop(page_id)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert (
            row.verdict == rule.verdict
            if rule
            else row.verdict == "allow" or "-" in host
        )
        rule_match_counts[bool(rule)] += 1
    assert not rows and len(rule_match_counts) == 2
