"""Executor-side helpers for converting between Arrow arrays and flat NumPy arrays."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_BYTES = 16 << 20


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise hold it during later jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash that uses the SplitMix64 multipliers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes each to bound memory usage. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    batch_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an array of equal-length lists to a 2-D NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


class CachedWordEncoder:
    """Encode batches of words as token ids, calling ``encode`` only on cache misses.

    The cache retains the first words seen, which tend to be the most frequent, up to ``REMEMBERED_BYTES``.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self.encode = encode
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and the token offsets corresponding to ``word_offsets``."""
        num_cached = np.searchsorted(
            flatten_to_bytes(self.words)[1][1:], REMEMBERED_BYTES
        )
        dict_array = pa.concat_arrays(
            [self.words[:num_cached], words]
        ).dictionary_encode()
        self.words = dict_array.dictionary
        self.ids = pa.concat_arrays(
            [self.ids[:num_cached], self.encode(self.words[num_cached:])]
        )
        encoded = self.ids.take(dict_array.indices[num_cached:])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)
