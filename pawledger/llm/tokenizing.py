"""Text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated text pieces.

A byte-level tokenizer splits text into words, numbers, punctuation and whitespace and never merges across
those boundaries. Pre-splitting at boundaries that can be determined from the bytes alone therefore gives the
same token ids. Since most pieces repeat, the library only has to encode a small fraction of the text.
"""

from __future__ import annotations

import json
import os
import string
from functools import reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pawledger.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    texts_to_buffer,
    buffer_to_texts,
)

SLOT_BITS = 21
POOL_IDS = 1 << 24

_KEY_BYTES = 24
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECES_AT_ONCE = 1 << 14
_BYTES_PER_CALL = 1 << 18
_PIECES_PER_RUN = 128

# Byte classes. A visible byte is guaranteed to start a non-whitespace character.
_VISIBLE, _ALPHANUMERIC, _PUNCTUATION = 1, 2, 3
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE, _NEWLINE = b" \n"


class TextEncoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_kinds = _byte_kinds(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes) - 1)

        # Direct-mapped cache: each slot holds one piece's key and the (offset, length) of its ids in the pool.
        self._keys = np.zeros((1 << SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._places = np.zeros((1 << SLOT_BITS, 2), np.int32)
        self._pool = np.zeros(POOL_IDS, self._id_type)
        self._pool_used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        if self._byte_kinds is None:
            return self._call_library(texts)
        data, text_offsets = texts_to_buffer(texts)
        piece_offsets = self._cuts(data, text_offsets)
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        batch_starts = range(0, len(piece_offsets), _PIECES_AT_ONCE)
        ids, lengths = zip(
            *(
                self._look_up(padded, piece_offsets[i : i + _PIECES_AT_ONCE + 1])
                for i in batch_starts
            )
        )
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a word's leading space or trailing punctuation, and around a single newline."""
        byte_classes = self._kinds(data)
        is_line_end = (byte_classes[:-1] >= _ALPHANUMERIC) & (data[1:] == _NEWLINE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == _SPACE) & (byte_classes[1:] >= _VISIBLE)
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[1:-1] |= is_line_end | (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _PUNCTUATION
        )
        is_boundary[2:-1] |= is_line_end[:-1] & (byte_classes[2:] >= _VISIBLE)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' token ids and per-piece token counts. Cache misses are encoded and added to the cache."""
        max_ids = piece_offsets[-1] - piece_offsets[0]
        if self._pool_used + max_ids > len(self._pool):
            self._keys[:] = 0
            self._pool, self._pool_used = (
                np.zeros(max(POOL_IDS, max_ids), self._id_type),
                0,
            )

        keys, slots = _compute_cache_keys_and_slots(data, piece_offsets)
        pool_spans = self._places.take(slots, axis=0)
        key_mismatches = (self._keys.take(slots, axis=0) != keys).T
        misses = np.flatnonzero(
            reduce(or_, key_mismatches, np.diff(piece_offsets) >= _KEY_BYTES)
        )

        distinct = buffer_to_texts(data, piece_offsets).take(misses).dictionary_encode()
        ids, id_offsets = self._encode_pieces(distinct.dictionary)
        self._pool[self._pool_used : self._pool_used + len(ids)] = ids
        pool_spans[misses] = np.column_stack(
            [self._pool_used + id_offsets[:-1], np.diff(id_offsets)]
        )[distinct.indices.to_numpy()]
        self._pool_used += len(ids)
        miss_slots, first_miss = np.unique(slots[misses], return_index=True)
        self._keys[miss_slots], self._places[miss_slots] = (
            keys[misses[first_miss]],
            pool_spans[misses[first_miss]],
        )

        pool_starts, lengths = pool_spans.T
        pool_indices = np.repeat(
            pool_starts - lengths_to_offsets(lengths)[:-1], lengths
        )
        pool_indices += np.arange(len(pool_indices))
        return self._pool.take(pool_indices), lengths

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in concatenated runs. A piece starting with a word's leading space can safely follow any other."""
        data, offsets = texts_to_buffer(pieces)
        starts = offsets[:-1]
        can_append = (np.diff(offsets) > 1) & (data[starts] == _SPACE)
        can_append &= self._kinds(data.take(starts + 1, mode="clip")) >= _VISIBLE
        can_append[::_PIECES_PER_RUN] = False
        ids, _ = self._call_library(
            buffer_to_texts(data, offsets[np.append(~can_append, True)])
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _call_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, self._id_type)], []
        for chunk_slice in iter_chunk_slices(
            texts_to_buffer(texts)[1], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk_slice].to_pylist(), add_special_tokens=False
            )
            lengths.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self._id_type,
                )
            )
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _compute_cache_keys_and_slots(
    data: np.ndarray, piece_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key (its bytes padded with 0xFF, which never occurs in UTF-8) and hash slot."""
    sliding_windows = np.ndarray(
        len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=1
    )
    keys = (
        sliding_windows[piece_offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    )
    keys |= _PADDING_MASKS.take(np.diff(piece_offsets), axis=0, mode="clip")
    hashes = reduce(
        lambda acc, word: (acc ^ acc >> np.uint64(29) ^ word) * _HASH_MULTIPLIER,
        keys.T,
        np.uint64(0),
    )
    return keys, (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _byte_kinds(definition: dict) -> bytes | None:
    """Build the byte class lookup table, or return None if pre-splitting is unsafe for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_splittable = (
        not definition["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(map(_is_delimited_token, added_tokens))
    )
    if not is_splittable:
        return None
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[0xC2:] = _VISIBLE
    byte_classes[list(_WHITESPACE_LEAD_BYTES)] = 0
    byte_classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    byte_classes[
        [ord(char) for char in string.punctuation if char not in reserved_chars]
    ] = _PUNCTUATION
    return byte_classes.tobytes()


def _is_delimited_token(token: dict) -> bool:
    """Check that an added token is punctuation-delimited, has no whitespace, and sets no strip or single-word flag."""
    content = token["content"]
    return (
        content.split() == [content]
        and {content[0], content[-1]} <= set(string.punctuation)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
    )
