import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from pawledger.llm import tokenizing
from pawledger.llm.plans import token_checksums
from pawledger.llm.token_store import DEFAULT_TOKENIZER, Shard, write_token_store
from pawledger.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    stored,
)
from tests.support import to_multiset, collect_tuples


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "size, alphabet",
    [(0, 1), (1, 1), (511, 2), (512, 300), (70_001, 50_257), (900, 200_000)],
)
def test_wavelet_matrix_queries_match_raw_sequence(size, alphabet):
    ids = (np.random.default_rng(size).zipf(1.2, size) % alphabet).astype(
        np.min_scalar_type(alphabet)
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 1, alphabet - 1, 1 << 20, *ids[:20].tolist()}:
        positions = np.flatnonzero(ids == token)
        assert matrix.count(token, -5, size + 5) == len(positions)
        assert matrix.count(token, size // 3, size // 2) == np.count_nonzero(
            ids[size // 3 : size // 2] == token
        )
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_text_splitting_and_cache_eviction_preserve_token_ids(name, monkeypatch):
    for setting, value in {
        "SLOT_BITS": 8,
        "POOL_IDS": 9000,
        "_PIECES_AT_ONCE": 100,
    }.items():
        monkeypatch.setattr(tokenizing, setting, value)
    fragments = [
        *"    \n\n\t\r.,'!<|>-aZ09é\x85\xa0 　\x1c\x00日🙂",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "...",
        "\n\n",
    ]
    rng = random.Random(1)
    encoder = tokenizing.TextEncoder(definition(name))
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(12_000)
    ] + [""] * 500
    expected = reference_token_ids(texts, name)
    for batch_start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts)[batch_start : batch_start + 500])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected[batch_start : batch_start + 500]


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    rows = sorted(stored(sample_dir, "documents"))
    expected = []
    start = 0
    for row, ids in zip(rows, reference_token_ids(row[1] for row in rows)):
        expected.append(
            (
                row[0],
                start,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
            )
        )
        start += len(ids) + 1
    assert sorted(collect_tuples(token_checksums(spark, sample_dir))) == expected


@pytest.fixture(scope="module")
def odd_store(spark, tmp_path_factory):
    return write_token_store(
        make_edge_case_documents(spark),
        tmp_path_factory.mktemp("tokens") / "store",
        shard_tokens=100,
    )


def test_edge_case_rows_round_trip_in_doc_id_order(odd_store):
    rows = sorted(odd_store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, -11, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [len(row.ids) for row in rows[:-1]]
    ).tolist()
    expected = zip(
        EDGE_CASE_ROWS, reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    )
    assert to_multiset((row.doc_id, *row.ids) for row in rows) == to_multiset(
        (row[0], *ids, 2) for row, ids in expected
    )


def test_store_queries_span_multiple_shards(spark, odd_store):
    rows = sorted(odd_store.documents().collect(), key=lambda row: row.start)
    ids = [token for row in rows for token in row.ids]
    top_token = Counter(ids[:150_000]).most_common(1)[0][0]

    counts_df = odd_store.counts([2, top_token, 60_000], 100, 150_000)
    assert dict(collect_tuples(counts_df)) == {
        token: ids[100:150_000].count(token) for token in (2, top_token)
    }
    expected = [
        (row.start + offset, row.doc_id, offset)
        for row in rows
        for offset, token in enumerate(row.ids)
        if token == top_token
    ]
    assert to_multiset(odd_store.occurrences(top_token)) == to_multiset(expected)
    tokens_df = odd_store.tokens_at(spark.range(-7, len(ids) + 70, 7).toDF("position"))
    assert sorted(collect_tuples(tokens_df)) == list(enumerate(ids))[::7]


def test_reading_corrupt_shard_raises(odd_store, tmp_path):
    content = bytearray(
        next(
            Path(odd_store.folder.removeprefix("file:")).glob("shards/*.wm")
        ).read_bytes()
    )
    content[-6] ^= 1
    (tmp_path / "damaged.wm").write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(str(tmp_path / "damaged.wm"))


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), tmp_path / "store")
        .checksums()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), tmp_path / "store")
