"""A ranked byte-level BPE vocabulary that encodes pre-tokens as token ids."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from matchframe.llm.arrays import to_list_array, flatten_to_bytes, lengths_to_offsets

# The pre-tokenization pattern used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens up to this length are merged in vectorized batches, taking at most one pass per byte.
SHORT_BYTES = 64
NO_RANK = 2**31 - 1
IDS_AT_ONCE = 1 << 20


class Vocabulary:
    """BPE tokens and their ranks, which are also their ids. The split pattern must match all input and use no lookbehind.

    A pre-token that is not in the vocabulary is encoded from its bytes by repeatedly merging the
    adjacent pair with the lowest rank, leftmost first, until no pair forms a token.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(merge_ranks, np.int64)
        self.pair_ranks = np.array([*merge_ranks.values(), NO_RANK], np.int32)
        # Tokens ordered by id, with a null sentinel at each end for out-of-range ids.
        token_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_id.get(rank) for rank in range(-1, max(token_by_id) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def read(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Encode a binary array of non-empty pre-tokens, returning a list of token ids for each."""
        is_token = pc.is_in(pieces, self.tokens)
        is_unbatched = np.asarray(is_token) | (
            pc.binary_length(pieces).to_numpy() > SHORT_BYTES
        )
        result_indices = [np.flatnonzero(is_unbatched)]
        results = [
            pa.array(
                map(self.merge_one, pieces.filter(is_unbatched).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]

        piece_indices, (data, offsets) = np.flatnonzero(
            ~is_unbatched
        ), flatten_to_bytes(pieces.filter(~is_unbatched))
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        ranks = self._rank_of_join(ids, np.roll(ids, -1))
        while len(piece_indices):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < NO_RANK
            keep_mask = can_merge.repeat(lengths)
            merge_pos = best_pairs[can_merge] & 0xFFFFFFFF
            result_indices.append(piece_indices[~can_merge])
            results.append(
                to_list_array(ids[~keep_mask], lengths_to_offsets(lengths[~can_merge]))
            )

            ids[merge_pos], keep_mask[merge_pos + 1] = ranks[merge_pos], False
            ranks[merge_pos - 1] = self._rank_of_join(
                ids[merge_pos - 1], ids[merge_pos]
            )
            ranks[merge_pos] = self._rank_of_join(
                ids[merge_pos], ids.take(merge_pos + 2, mode="clip")
            )
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            piece_indices = piece_indices[can_merge]
            lengths = lengths[can_merge] - 1
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def merge_one(self, piece: bytes) -> list[int]:
        """Encode a single pre-token of any length, using a min-heap of candidate merges."""
        size, get_rank = len(piece), self.ranks.get
        if piece in self.ranks:
            return [get_rank(piece)]
        # Linked list indexed by byte offset: each token's end and the previous token's start.
        # Offsets that don't start a token have an end of 0.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(piece[prev_starts[start] : end])) is not None
                ):
                    heapq.heappush(merge_heap, (rank, prev_starts[start], end))
                if (
                    end < size
                    and (rank := get_rank(piece[start : ends[end]])) is not None
                ):
                    heapq.heappush(merge_heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]

    def concatenate(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes, or to null if the list is null or contains an unknown id."""
        if len(id_lists) > 1 and len(id_lists.flatten()) > IDS_AT_ONCE:
            midpoint = len(id_lists) // 2
            return pa.concat_arrays(
                [
                    self.concatenate(id_lists[:midpoint]),
                    self.concatenate(id_lists[midpoint:]),
                ]
            )
        tokens = self.tokens.take(
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self.tokens) - 2)
            + 1
        )
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.cast(pa.binary()), mask=id_lists.is_null()
            ),
            b"",
        )

    def _rank_of_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]
