"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from matchframe.llm.arrays import (
    CachedWordEncoder,
    to_list_array,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    release_memory,
)
from matchframe.llm.vocabulary import SPLIT_PATTERN

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids array<int>"
BYTES_AT_ONCE = 4 << 20
WORDS_PER_CALL = 32

# tiktoken's rank-based merging slows down or fails on very long runs, so longer texts fall back to the tokenizer.
MAX_RANK_ENCODING_BYTES = 4096

# Includes the leading UTF-8 byte of every whitespace character.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Matches any character outside the long-stable Latin, Greek, Cyrillic, punctuation, kana and Han ranges.
# Regex engines built on different Unicode versions may classify such characters differently.
UNSAFE_CHAR_PATTERN = re.compile(
    r"[^\x00-\u052f\u2000-\u205f\u3000-\u30ff\u4e00-\u9fa5]"
)

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest, in order, to U+0100 onwards.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class WordCachingEncoder:
    """Encodes texts exactly as a byte-level tokenizer does, but caches the token ids of each distinct word.

    Texts are split into words before a space that precedes a visible character, and between a letter and a
    punctuation mark, since no token spans those boundaries. Most words are repeats and hit the cache.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if (
            not is_plain_byte_level
            or self.tokenizer.normalizer
            or not all(token.special for token in added_tokens)
        ):
            raise ValueError("Only plain byte-level tokenizers are supported.")
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.by_rank = _build_tiktoken_encoding(json.loads(tokenizer_json)["model"])
        self.remembered = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        boundaries = np.append(_word_start_mask(data), True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return self.remembered(
            _split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, joined only where the tokenizer will split them again, and regroup ids by byte offset."""
        data, offsets = flatten_to_bytes(words)
        joinable = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joinable[::WORDS_PER_CALL] = False
        chunks = (
            _split_at_offsets(data, np.append(offsets[:-1][~joinable], len(data)))
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _ids_of(self, text: str) -> list[int]:
        if (
            self.by_rank
            and len(text) <= MAX_RANK_ENCODING_BYTES
            and not UNSAFE_CHAR_PATTERN.search(text)
        ):
            return self.by_rank.encode_ordinary(text)
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Build a faster, equivalent encoder, or return None unless ids follow training order: bytes, then merges."""
    non_visible_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
    code_point_to_byte = {byte: byte for byte in VISIBLE_BYTES} | dict(
        enumerate(non_visible_bytes, 0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    if not merged_tokens or list(map(model["vocab"].get, merged_tokens)) != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    tokens = [*map(chr, code_point_to_byte), *merged_tokens]
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"].get(token)
        for token in tokens
    }
    if None in ranks.values():
        return None
    return tiktoken.Encoding(
        "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    def is_in(values: np.ndarray, byte_set: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_set)).take(values)

    spaces = np.flatnonzero(data == ord(" "))
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    mask = np.zeros(len(data), bool)
    mask[spaces] = ~is_in(data.take(spaces + 1, mode="clip"), WHITESPACE_LEAD_BYTES)
    mask[punctuation] = is_in(
        data.take(punctuation - 1, mode="clip"), string.ascii_letters.encode()
    )
    return mask


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    Only documents that exceed the capacity are split, and only their first piece may be short. Each row has
    the document id, the zero-based ``piece`` index, the ``start`` and ``length`` of its ``ids`` within the
    document, and ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers. Special tokens in
    a text are encoded as ordinary text. Null text is treated as empty; rows with null or duplicate ids are
    processed like any other. Other columns are ignored, and empty input produces no pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = docs.select(id_column, text_column)
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(PIECE_SCHEMA)])

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch[1], BYTES_AT_ONCE)
        ):
            encoder = encoder or WordCachingEncoder(tokenizer_json)
            ids, offsets = encoder.encode(chunk[1])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            piece_offsets = lengths_to_offsets(ends - starts)
            checksums = np.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(piece_offsets.tolist())
                ],
                np.int64,
            )
            columns = [
                piece_indices.astype(np.int32),
                starts,
                ends - starts,
                checksums,
                to_list_array(ids, piece_offsets),
            ]
            yield pa.record_batch([chunk[0].take(doc_indices), *columns], schema.names)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from tokenize_batches(batches)
        release_memory()

    return texts_df.mapInArrow(tokenize_partition, schema)
