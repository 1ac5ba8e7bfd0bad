"""Sketches of shingle sets: b-bit MinHash signatures (Li and Koenig, 2010) and parity bitmaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm.batches import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
    splitmix64,
)

# A signature has one byte per hash function and is split into chunks for indexing.
N_CHUNKS = 32
CHUNK_LENGTH = 6
SIGNATURE_LENGTH = N_CHUNKS * CHUNK_LENGTH
# Signatures within this Hamming distance have a chunk with at most one mismatch. At Jaccard
# similarity 0.8, signatures differ in 38 positions on average and exceed the radius once in
# 100,000 pairs; at 0.85, once in six billion.
HAMMING_RADIUS = 2 * N_CHUNKS - 1
MIN_SIMILARITY_PERCENT = 80

PARITY_BITS = 2048
ROW_BITS = 11

SKETCH_SCHEMA = "n_shingles long, signature binary, parity binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least ``percent`` Jaccard similarity of ``width``-word shingles.

    Words are ASCII-lowercased before comparison. A text with fewer than ``width`` words is a single
    shingle, and a text with no words never matches.
    """

    width: int = 5
    percent: int = MIN_SIMILARITY_PERCENT

    def __post_init__(self) -> None:
        if self.width < 1 or not MIN_SIMILARITY_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"width must be positive, and percent from {MIN_SIMILARITY_PERCENT} to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        n_common = len(left & right)
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common) > 0


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, sorted by row."""
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(tokenized.vocabulary)[tokenized.codes]
    rows = lengths_to_segment_ids(tokenized.lengths)
    positions = lengths_to_positions(tokenized.lengths)
    n_remaining = tokenized.lengths[rows] - positions
    shingles = hashes
    for offset in range(1, width):
        shingles = np.where(
            offset < n_remaining,
            splitmix64(shingles) + np.roll(hashes, -offset),
            shingles,
        )
    packed = rows.view(np.uint64) << (64 - ROW_BITS) | shingles >> ROW_BITS
    packed = np.sort(packed[(n_remaining >= width) | (positions == 0)])
    distinct = np.concatenate([packed[:1], packed[1:][packed[1:] != packed[:-1]]])
    return (distinct >> (64 - ROW_BITS)).view(np.int64), splitmix64(
        distinct << ROW_BITS
    )


def _to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a byte matrix with one row per value."""
    content = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(content, np.uint8).reshape(len(column), width)


def compute_sketches(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    """Compute the :data:`SKETCH_SCHEMA` columns and a 128-bit ``fingerprint`` per shingle set."""
    if len(texts) > 1 << ROW_BITS:
        raise ValueError(f"at most {1 << ROW_BITS} texts can be sketched at once")
    rows, hashes = _hash_shingles(texts, width)
    sizes = np.bincount(rows, minlength=len(texts))
    has_shingles = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]

    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers = splitmix64(np.arange(SIGNATURE_LENGTH)).astype(np.uint32) | 1
    min_hashes = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint64)
    min_hashes[has_shingles] = np.column_stack(
        [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers]
    )

    hash_sums = np.zeros((len(texts), 2), np.uint64)
    hash_sums[has_shingles] = np.column_stack(
        [np.add.reduceat(h, starts) for h in (hashes, splitmix64(hashes))]
    )
    bit_idx = rows * PARITY_BITS + (hashes % PARITY_BITS).view(np.int64)
    parities = (
        np.bincount(bit_idx, minlength=len(texts) * PARITY_BITS).astype(np.uint8) & 1
    )
    return {
        "n_shingles": pa.array(sizes),
        "signature": _to_binary(splitmix64(min_hashes).astype(np.uint8)),
        "parity": _to_binary(np.packbits(parities.reshape(-1, PARITY_BITS), axis=1)),
        "fingerprint": _to_binary(hash_sums),
    }


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one key per signature position: the hash of its chunk with that position masked out.

    Two signatures share a key if and only if one of their chunks differs in at most one position.
    """
    shifts = 8 * np.arange(CHUNK_LENGTH, dtype=np.uint64)
    chunks = (signatures.reshape(-1, N_CHUNKS, CHUNK_LENGTH) << shifts).sum(
        axis=2, keepdims=True
    )
    masked = (chunks & ~(np.uint64(255) << shifts)).reshape(-1, SIGNATURE_LENGTH)
    return splitmix64(
        masked | np.arange(SIGNATURE_LENGTH, dtype=np.uint64) << 8 * CHUNK_LENGTH
    )


def first_shared_key(mismatches: np.ndarray) -> np.ndarray:
    """Return the position of the first key two signatures share, given their mismatch mask."""
    chunks = mismatches.reshape(-1, N_CHUNKS, CHUNK_LENGTH)
    is_shared = chunks.sum(axis=2, keepdims=True) == chunks
    return is_shared.reshape(-1, SIGNATURE_LENGTH).argmax(axis=1)


@dataclass(frozen=True)
class Sketches:
    """The columns of :data:`SKETCH_SCHEMA` as NumPy arrays."""

    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Sketches:
        return cls(
            rows["n_shingles"].to_numpy(),
            to_matrix(rows["signature"], SIGNATURE_LENGTH),
            to_matrix(rows["parity"], PARITY_BITS // 8).view(np.uint64),
        )

    def errors(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.signatures[a] != self.signatures[b]

    def candidates(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Return indices of pairs within the Hamming radius that pass the size and parity filters.

        Size difference and parity bitmap distance are lower bounds on the symmetric difference.
        """
        max_diff = (self.sizes[a] + self.sizes[b]) * (100 - percent) // (100 + percent)
        pair_idx = np.flatnonzero(np.abs(self.sizes[a] - self.sizes[b]) <= max_diff)
        distances = np.bitwise_count(
            self.errors(a[pair_idx], b[pair_idx]).view(np.uint64)
        ).sum(axis=1)
        pair_idx = pair_idx[distances <= HAMMING_RADIUS]
        parity_distances = np.bitwise_count(
            self.parities[a[pair_idx]] ^ self.parities[b[pair_idx]]
        ).sum(axis=1)
        return pair_idx[parity_distances <= max_diff[pair_idx]]
