"""Tests for WARC fixity checks. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import random
import re
from datetime import UTC, datetime

import pytest

from pawledger.llm.fixity import (
    TREE_HEIGHT,
    audit_replicas,
    build_tree,
    find_differing_nodes,
)
from pawledger.llm.plans import replica_audit
from pawledger.llm.warc import is_valid_record, compute_record_digests, write_archives
from pawledger.operators.frames import create_literal_df
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import to_multiset, collect_tuples

CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string"
LONG_URL = "http://example.org/" + generate_text("address", 1500).replace(" ", "/")
PAGES = [
    (page_id, f"http://example.org/{page_id}", generate_text(page_id, 300))
    for page_id in range(400)
] + [
    (400, None, None),
    (None, "http://example.org/ü \r\nInjected: header", ""),
    (401, "http://example.org/twice", "<p>🙂</p>\r\n\r\n"),
    (401, "http://example.org/twice", "<p>🙂</p>\r\n\r\n"),
    (402, "http://example.org/long", generate_text("long", 400_000)),
    (400, LONG_URL, "Behind a long header"),
]
FIRST = "000000-0000.warc.gz"
SECOND = "000000-0001.warc.gz"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "primary"
    write_archives(
        add_conflicting_columns(create_literal_df(spark, PAGE_SCHEMA, PAGES)).coalesce(
            1
        ),
        archive_dir,
        CAPTURED_AT,
        archive_bytes=400_000,
    )
    return archive_dir


@pytest.fixture(scope="module")
def primary(spark, folder):
    return build_tree(spark, folder, folder.with_name("tree"))


@pytest.fixture
def files(folder):
    return {
        file.name: bytearray(file.read_bytes())
        for file in sorted(folder.glob("*.warc.gz"))
    }


def build_test_tree(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, content in files.items():
        (archive_dir / name).write_bytes(content)
    return build_tree(spark, archive_dir, f"{archive_dir}-tree")


def test_writes_every_page_as_valid_warc_record(files):
    assert list(files) == [FIRST, SECOND]
    content = b"".join(map(gzip.decompress, files.values()))
    bodies = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\n") == 7
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        bodies.append(content[:length].decode())
        assert content[length : length + 4] == b"\r\n\r\n"
        content = content[length + 4 :]
    assert sorted(bodies) == sorted(page[2] or "" for page in PAGES)


def test_ranges_cover_every_byte_regardless_of_split_size(spark, folder, files):
    ranges = compute_record_digests(spark, folder, split_bytes=50_001).collect()
    assert to_multiset(ranges) == to_multiset(compute_record_digests(spark, folder))
    assert len({row.record_id for row in ranges}) == len(ranges) == len(PAGES)
    assert LONG_URL in {row.target_uri for row in ranges}
    assert sum(row.length for row in ranges) == sum(map(len, files.values()))
    for row in ranges:
        assert (
            row.digest
            == hashlib.sha256(
                files[row.archive][row.offset : row.offset + row.length]
            ).hexdigest()
        )
        assert is_valid_record(str(folder / row.archive), row.offset, row.length)


def test_identical_replicas_have_equal_roots(spark, primary, files, tmp_path):
    replica = build_test_tree(spark, tmp_path / "replica", files)
    assert (
        to_multiset(replica.roots()) == to_multiset(primary.roots())
        and primary.roots().count() == 2
    )
    assert audit_replicas(primary, replica).collect() == []


def test_bit_flip_is_localized_to_one_branch(spark, primary, files, tmp_path):
    record = primary.level(0).filter("target_uri = 'http://example.org/150'").first()
    files[FIRST][record.node + record.length // 2] ^= 1
    replica = build_test_tree(spark, tmp_path / "replica", files)
    assert [
        find_differing_nodes(primary, replica, level).count()
        for level in (TREE_HEIGHT, 1)
    ] == [1, 1]
    columns = (
        "archive",
        "offset",
        "finding",
        "target_uri",
        "primary_sound",
        "replica_sound",
    )
    findings = collect_tuples(audit_replicas(primary, replica), *columns)
    assert findings == [(FIRST, record.node, "altered", record.target_uri, True, False)]


def test_distinguishes_missing_extra_and_moved_records(spark, primary, files, tmp_path):
    records = primary.level(0).filter(f"archive = '{FIRST}'").orderBy("node").collect()
    del files[FIRST][records[9].node : records[10].node]
    replica = build_test_tree(
        spark,
        tmp_path / "replica",
        {FIRST: files[FIRST], SECOND: b"", "stray.warc": b"not an archive"},
    )
    findings = sorted(
        collect_tuples(
            audit_replicas(primary, replica),
            "archive",
            "offset",
            "finding",
            "n_records",
        )
    )
    assert findings[0] == (FIRST, records[9].node, "missing", 1)
    assert findings[1] == (FIRST, records[10].node, "moved", len(records) - 10)
    assert [(row[0], *row[2:]) for row in findings[2:-1]] == [
        (SECOND, "missing", 1)
    ] * (len(PAGES) - len(records))
    assert findings[-1] == ("stray.warc", 0, "extra", 1)


def test_mixed_corruption_findings_match_full_record_comparison(
    spark, folder, primary, files, tmp_path
):
    rng = random.Random(8)
    corrupted = b""
    expected = []
    offsets_by_shift = {}
    for record in (
        primary.level(0).filter(f"archive = '{FIRST}'").orderBy("node").collect()
    ):
        content = bytes(files[FIRST][record.node : record.node + record.length])
        status = rng.choices(["kept", "missing", "altered"], [30, 1, 1])[0]
        if status != "kept":
            expected.append((record.node, status, 1))
        elif len(corrupted) != record.node:
            offsets_by_shift.setdefault(len(corrupted) - record.node, []).append(
                record.node
            )
        corrupted += {"kept": content, "missing": b"", "altered": content[:-20]}[status]
    expected += [
        (offsets[0], "moved", len(offsets)) for offsets in offsets_by_shift.values()
    ]
    (tmp_path / FIRST).write_bytes(corrupted)
    (tmp_path / SECOND).write_bytes(files[SECOND])
    assert to_multiset(
        collect_tuples(
            replica_audit(spark, folder, tmp_path), "offset", "finding", "n_records"
        )
    ) == to_multiset(expected)


def test_record_nested_in_uncompressed_record_is_treated_as_payload(spark, tmp_path):
    def make_record(body):
        return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)

    records = [
        make_record(b"first"),
        make_record(b"WARC/1.1\r\n" * 40 + make_record(b"quoted") * 30),
        make_record(b"last"),
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(records))
    for split_bytes in (300, 1 << 20):
        lengths = [
            row.length
            for row in sorted(
                compute_record_digests(spark, tmp_path, split_bytes).collect()
            )
        ]
        assert lengths == list(map(len, records))


def test_uncompressed_archive_is_validated_by_block_digests(spark, files, tmp_path):
    uncompressed = gzip.decompress(files[FIRST])
    corrupted_tree = build_test_tree(
        spark,
        tmp_path / "damaged",
        {"a.warc": uncompressed[:-10] + b"#" + uncompressed[-9:]},
    )
    findings = audit_replicas(
        corrupted_tree,
        build_test_tree(spark, tmp_path / "sound", {"a.warc": uncompressed}),
    )
    assert collect_tuples(findings, "offset", "primary_sound", "replica_sound") == [
        (uncompressed.rindex(b"WARC/1.1"), False, True)
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_archives(
            create_literal_df(spark, PAGE_SCHEMA, []), tmp_path / "none", CAPTURED_AT
        ).collect()
        == []
    )
    tree = build_tree(spark, tmp_path / "none", tmp_path / "tree")
    assert audit_replicas(tree, tree).collect() == []
