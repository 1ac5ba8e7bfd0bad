"""NumPy helpers for tokenization, hashing and ragged arrays on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a pseudorandom permutation of the 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes (unsigned) and the index of each input hash among them.

    ``sort`` is several times faster than ``argsort``, so the hashes are first sorted with their
    low bits replaced by their indices. The result is nearly sorted, which makes the final stable
    ``argsort`` cheap.
    """
    hashes, bits = hashes.view(np.uint64), np.uint64(len(hashes).bit_length())
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    coarse_order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    presorted = hashes[coarse_order]
    fine_order = np.argsort(presorted, kind="stable")
    sorted_hashes = presorted[fine_order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.intp)
    inverse[coarse_order[fine_order]] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into balanced, contiguous slices that exceed ``budget`` by at most one item."""
    cumulative_costs = lengths_to_offsets(costs)
    targets = np.linspace(
        0, cumulative_costs[-1], cumulative_costs[-1] // budget + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(cumulative_costs, targets), len(costs))
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_overhead_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + row_overhead_bytes
        yield from (batch[row_slice] for row_slice in split_by_budget(sizes, max_bytes))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into a list column with the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` into ``vocabulary``, plus each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        lengths = np.diff(
            lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(tokens))]
        )
        return cls(encoded.dictionary, codes[is_word], lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
