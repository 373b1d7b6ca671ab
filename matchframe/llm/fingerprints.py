"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994).

A text's bytes are grouped into phrases, which are grouped into longer phrases until only one remains.
Each phrase is identified by a hash of its children (its "name"). Boundaries come from deterministic coin
tossing (Cole and Vishkin, 1986) and depend on only a few neighbouring symbols, so a passage is parsed the
same way at any offset and keeps all its hashes except a few per level at either end. For the same reason,
a long text can be parsed one window at a time, carrying over a few symbols per level.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.llm.arrays import flatten_to_bytes, mix64, iter_batch_slices

BYTES_AT_ONCE = 1 << 18
WINDOW_BYTES = 1 << 19

# Four rounds reduce 64-bit hashes to six labels, which keeps phrases shorter than 12 symbols.
COIN_TOSS_ROUNDS = 4

# A fingerprint consists of the text's root hash and 16 bits of the minimum hash in each bin.
MINHASH_BINS = 128
FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("bins", ">u2", MINHASH_BINS)])

# Shorter phrases recur by chance, so they are excluded unless they cover at least an eighth of their text.
MIN_PHRASE_BYTES = 12


class Phrases(NamedTuple):
    """One parse level for a batch of texts: each phrase's hash, its start offset, and whether it starts a text."""

    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    def part(self, selector: slice | np.ndarray) -> "Phrases":
        return Phrases(*(column[selector] for column in self))

    def after(self, prefix: "Phrases | None") -> "Phrases":
        return (
            self if prefix is None else Phrases(*map(np.concatenate, zip(prefix, self)))
        )


class LevelBuilder:
    """Incrementally builds one parse level from chunks of the level below."""

    def __init__(self) -> None:
        self.is_top = True
        self._run, self._run_repeats = None, 1
        self._tail, self._resume_at = None, 0

    def feed(self, symbols: Phrases, last: bool) -> tuple[Phrases, int | None]:
        """Consume a chunk and return the completed phrases and, unless it is the last chunk, the pending phrase's offset."""
        symbols = self._without_runs(symbols, last).after(self._tail)
        if not len(symbols.names):
            return symbols, self._resume_at
        symbols.opens[0] = True
        phrases = _build_next_level(symbols)
        resume_index = np.searchsorted(phrases.starts, self._resume_at)
        completed, self._resume_at = (
            phrases.part(slice(resume_index, None if last else -1)),
            phrases.starts[-1],
        )
        pending_index = np.searchsorted(symbols.starts, self._resume_at)
        self._tail = symbols.part(
            np.arange(max(pending_index - COIN_TOSS_ROUNDS - 2, 0), len(symbols.names))
        )
        self.is_top &= completed.opens.all()
        return completed, None if last else self._resume_at

    def _without_runs(self, symbols: Phrases, last: bool) -> Phrases:
        """Collapse each run of equal hashes into one symbol, since coin tossing requires adjacent symbols to differ."""
        symbols = symbols.after(self._run)
        run_starts = symbols.opens.copy()
        run_starts[0] = True
        run_starts[1:] |= symbols.names[1:] != symbols.names[:-1]
        run_starts = np.flatnonzero(run_starts)
        runs = symbols.part(run_starts)
        run_lengths = np.diff(run_starts, append=len(symbols.names))
        run_lengths[0] += self._run_repeats - 1
        self._run, self._run_repeats = symbols.part(run_starts[-1:]), run_lengths[-1]
        repeated = np.flatnonzero(run_lengths > 1)
        runs.names[repeated] = mix64(
            runs.names[repeated] + mix64(run_lengths[repeated].view(np.uint64))
        )
        return runs if last else runs.part(slice(-1))


def deterministic_coin_tossing(
    hashes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Reduce hashes to labels from 0 to 5, such that adjacent labels differ wherever adjacent hashes do.

    Each round replaces a label with the index and value of the lowest bit in which it differs from its left neighbour.
    """
    labels = hashes
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _build_next_level(level: Phrases) -> Phrases:
    """Build the next parse level, starting a phrase at the start of each text and at each local maximum of the labels."""
    labels = deterministic_coin_tossing(level.names, level.opens)
    boundaries = level.opens.copy()
    boundaries[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~level.opens[2:]
        & ~level.opens[:-2]
    )
    boundaries = np.flatnonzero(boundaries)
    sizes = np.diff(boundaries, append=len(labels))
    position_deltas = np.ones(len(labels), np.int8)
    position_deltas[boundaries[1:]] = 1 - sizes[:-1]
    multipliers = mix64(np.arange(128, dtype=np.uint64)) | 1
    prefix_sums = np.cumsum(
        level.names * multipliers.take(np.cumsum(position_deltas, dtype=np.int8))
    )[boundaries + sizes - 1]
    hashes = np.where(
        sizes > 1,
        mix64(np.diff(prefix_sums, prepend=np.uint64(0))),
        level.names[boundaries],
    )
    return Phrases(hashes, level.starts[boundaries], level.opens[boundaries])


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[Phrases, np.ndarray, np.ndarray]]:
    """Yield chunks of phrases from every level above the raw bytes, with their lengths and text indices.

    A text reduced to one phrase repeats it while the other texts are still being parsed, and its root phrase comes last.
    """
    byte_hashes = mix64(np.arange(256, 512, dtype=np.uint64))
    builders = []
    for start in range(0, len(data), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, len(data))
        phrases = Phrases(
            byte_hashes.take(data[start:end]),
            np.arange(start, end),
            np.zeros(end - start, bool),
        )
        phrases.opens[offsets[(offsets >= start) & (offsets < end)] - start] = True
        for depth in count():
            if depth == len(builders):
                builders.append(LevelBuilder())
            phrases, pending_start = builders[depth].feed(
                phrases, last=end == len(data)
            )
            if not len(phrases.names):
                break
            text_indices = np.repeat(
                np.arange(len(offsets) - 1),
                np.diff(np.searchsorted(phrases.starts, offsets)),
            )
            yield phrases, np.diff(
                phrases.starts, append=pending_start or end
            ), text_indices
            if end == len(data) and builders[depth].is_top:
                break


def fingerprint(text: Column | str) -> Column:
    """Return a fixed-length hexadecimal sketch of the phrase hashes of a whole text. Null is treated as empty.

    The result depends only on the text, so equal texts have equal fingerprints. Memory overhead beyond
    the text itself is a few dozen megabytes, regardless of its length.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        records = np.zeros(len(texts), FINGERPRINT_DTYPE)
        for row_slice in iter_batch_slices(texts, BYTES_AT_ONCE):
            records["root"][row_slice], records["bins"][row_slice] = (
                _compute_minhash_sketches(*flatten_to_bytes(texts[row_slice]))
            )
        return pa.array([record.tobytes().hex() for record in records], pa.string())

    return F.arrow_udf(sketch, "string")(text)


def _compute_minhash_sketches(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's root hash and one-permutation MinHash (Li, Owen and Zhang, 2012), with 0 for empty bins."""
    text_lengths = np.diff(offsets)
    empty_sentinel = np.iinfo(np.uint64).max
    min_lengths = np.minimum(text_lengths // 8, MIN_PHRASE_BYTES)
    root_hashes = np.zeros(len(text_lengths), np.uint64)
    min_hashes = np.full(len(text_lengths) * MINHASH_BINS, empty_sentinel, np.uint64)
    for level, lengths, text_indices in parse_phrases(data, offsets):
        eligible = np.flatnonzero(lengths >= min_lengths[text_indices])
        hashes = level.names[eligible]
        np.minimum.at(
            min_hashes,
            text_indices[eligible] * MINHASH_BINS
            + (hashes >> 16).view(np.int64) % MINHASH_BINS,
            hashes,
        )
        root_hashes[text_indices[level.opens]] = level.names[level.opens]
    return root_hashes, np.where(
        min_hashes == empty_sentinel, 0, np.maximum(min_hashes & 0xFFFF, 1)
    ).reshape(-1, MINHASH_BINS)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase hashes from their fingerprints.

    The result is 1 for equal texts, including two empty ones, and null if either fingerprint is null.
    """

    def decode_bins(fingerprints: pa.Array) -> np.ndarray:
        hex_digits, _ = flatten_to_bytes(
            fingerprints.fill_null("00" * FINGERPRINT_DTYPE.itemsize)
        )
        return np.frombuffer(
            bytes.fromhex(hex_digits.tobytes().decode()), FINGERPRINT_DTYPE
        )["bins"]

    def compare(left_fingerprints: pa.Array, right_fingerprints: pa.Array) -> pa.Array:
        left_bins = decode_bins(left_fingerprints)
        right_bins = decode_bins(right_fingerprints)
        num_occupied = ((left_bins | right_bins) > 0).sum(axis=1)
        num_mismatched = (left_bins != right_bins).sum(axis=1)
        null_mask = np.asarray(left_fingerprints.is_null()) | np.asarray(
            right_fingerprints.is_null()
        )
        return pa.array(
            1 - num_mismatched / np.maximum(num_occupied, 1), mask=null_mask
        )

    return F.arrow_udf(compare, "double")(left, right)


def phrase_signatures(
    docs: DataFrame,
    shortest: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, hash (``name``), ``start`` and ``length`` of every phrase of at least ``shortest`` bytes.

    Offsets and lengths are in UTF-8 bytes. Group by ``name`` to find passages shared between documents
    at any offset. Null and empty texts have no phrases; rows with null or duplicate ids are parsed normally.
    """
    texts = docs.select(id_column, text_column)
    schema = StructType(
        [texts.schema[0], *StructType.fromDDL("name long, start long, length long")]
    )

    def extract_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch[1], BYTES_AT_ONCE)
        ):
            data, offsets = flatten_to_bytes(chunk[1])
            root_seen = np.zeros(len(chunk), bool)
            for level, lengths, text_indices in parse_phrases(data, offsets):
                emit_mask = (lengths >= shortest) & ~root_seen[text_indices]
                root_seen[text_indices[lengths == np.diff(offsets)[text_indices]]] = (
                    True
                )
                starts = level.starts[emit_mask]
                lengths = lengths[emit_mask]
                text_indices = text_indices[emit_mask]
                columns = [
                    chunk[0].take(text_indices),
                    level.names[emit_mask].view(np.int64),
                    starts - offsets[text_indices],
                    lengths,
                ]
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(extract_phrases, schema)
