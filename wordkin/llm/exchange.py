"""Shuffle the distinct hashed keys of each block of rows to the shards that aggregate them.

Counting n-grams or signature keys yields hundreds of keys per document, most of them unique. One
row per key would cost several times their size to shuffle, so a block sends each shard one packed
row, called a message. Keys are deduplicated within each block, which prevents hot shards.

The shard count grows with the corpus while the block size stays fixed, so messages would eventually
shrink to a single key. :class:`ShardRouting` therefore limits the fan-out per sender: above that
limit, messages go through relays, which aggregate by key and repartition their key range.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm.batches import factorize_hashes, lengths_to_offsets
from wordkin.runtime.scratch import checkpoint

PARCEL_SCHEMA = "block long, shard long, n_keys long, gaps binary, amounts binary"
REPLY_SCHEMA = "block long, shard long, numbers binary"

# At this fan-out, a block of a million keys still has dozens of keys per message.
MAX_FAN_OUT = 1 << 14

# Expands one result per distinct key to one per requested key, given the inverse indices.
DistributeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pack(numbers: np.ndarray) -> bytes:
    """Downcast 64-bit integers to the smallest unsigned type, byte-shuffle and compress them."""
    unsigned = numbers.reshape(-1, 1).view(np.uint64)
    downcast = unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)))
    return zstandard.compress(
        downcast.view(np.uint8).T.tobytes() + bytes([downcast.itemsize]), 1
    )


def unpack(packed: pa.Scalar) -> np.ndarray:
    content = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    planes = content[:-1].reshape(content[-1], -1)
    return np.stack(planes, axis=1).view(f"u{len(planes)}").ravel().astype(np.int64)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def count_keys_per_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted, unsigned ``keys``; return the non-empty shards and their sizes."""
    shards, lengths = np.unique(
        (keys >> 32) * np.uint64(n_shards) >> 32, return_counts=True
    )
    return shards.view(np.int64), lengths


def _build_shard_messages(
    block: int, keys: np.ndarray, amounts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one message per shard. The sorted hashes are delta-encoded to use fewer bits."""
    shards, lengths = count_keys_per_shard(keys, n_shards)
    slices = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(lengths).tolist())
    ]
    deltas = (np.diff(keys[span], prepend=np.uint64(0)) for span in slices)
    return pa.record_batch(
        {
            "block": np.full(len(shards), block),
            "shard": shards,
            "n_keys": lengths,
            "gaps": pa.array(map(pack, deltas), pa.binary()),
            "amounts": pa.array(
                [pack(amounts[:, span]) for span in slices], pa.binary()
            ),
        }
    )


@dataclass(frozen=True)
class KeyAggregate:
    """The sorted, distinct ``keys`` of a set of messages, with one row of ``sums`` per measure.

    ``places`` holds the inverse indices, mapping each message key to its position in ``keys``.
    """

    keys: np.ndarray
    places: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table) -> KeyAggregate:
        key_arrays = [
            np.cumsum(unpack(deltas).view(np.uint64)) for deltas in messages["gaps"]
        ]
        keys, inverse = factorize_hashes(
            np.concatenate([np.empty(0, np.uint64), *key_arrays])
        )
        amounts = (
            unpack(packed).reshape(-1, len(key_array))
            for packed, key_array in zip(messages["amounts"], key_arrays)
        )
        sums = [
            np.bincount(inverse, np.concatenate(measure)) for measure in zip(*amounts)
        ]
        return cls(
            keys, inverse, np.array(sums, np.int64).reshape(len(sums), len(keys))
        )


def build_replies(asked: pa.Table, numbers: np.ndarray) -> pa.Table:
    """Build replies to a shard's messages from ``numbers``, which has one value or row per key."""
    chunks = np.split(numbers, lengths_to_offsets(asked["n_keys"].to_numpy()))[1:-1]
    packed = pa.array(map(pack, chunks), pa.binary())
    return asked.select(["block", "shard"]).append_column("numbers", packed)


def decode_replies(answers: pa.Table) -> np.ndarray:
    """Decode a block's replies from :func:`build_replies` into values in key order."""
    return np.concatenate(
        [unpack(packed) for packed in answers.sort_by("shard")["numbers"]]
    )


def cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``combine`` to each pair of groups."""
    groups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return groups.applyInArrow(lambda left, right: combine(left, right), schema)


def _aggregate_and_forward(messages_df: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate each relay's messages and forward them, using the relay ID as the block ID."""

    def merge_messages(messages: pa.Table) -> pa.Table:
        agg = KeyAggregate.of(messages)
        return pa.table(
            _build_shard_messages(
                messages["relay"][0].as_py(), agg.keys, agg.sums, n_shards
            )
        )

    return messages_df.groupBy("relay").applyInArrow(merge_messages, PARCEL_SCHEMA)


def _relay_replies(asked: pa.Table, answers: pa.Table, share: DistributeFn) -> pa.Table:
    agg = KeyAggregate.of(asked)
    return build_replies(
        asked, share(decode_replies(answers).reshape(len(agg.keys), -1), agg.places)
    )


@dataclass(frozen=True)
class RoutedMessages:
    """The messages received by the shards (``parcels``) and by each hop's relays (``relayed``)."""

    parcels: DataFrame
    relayed: list[DataFrame]

    def answer(
        self, answers: DataFrame, share: DistributeFn = operator.getitem
    ) -> DataFrame:
        """Route the shards' replies (see :func:`build_replies`) back to the source blocks."""
        relay_fn = partial(_relay_replies, share=share)
        for requests_df in reversed(self.relayed):
            replies_df = answers.selectExpr("block AS relay", "shard", "numbers")
            answers = cogroup(requests_df, replies_df, "relay", relay_fn, REPLY_SCHEMA)
        return answers


@dataclass(frozen=True)
class ShardRouting:
    """The number of key range partitions at each hop. The last hop's partitions are the shards."""

    widths: tuple[int, ...]

    @classmethod
    def to(cls, n_shards: int) -> ShardRouting:
        """Plan the fewest hops that limit each sender to about :data:`MAX_FAN_OUT` messages."""
        n_hops = math.ceil(math.log(n_shards, MAX_FAN_OUT))
        return cls(
            (*(round(n_shards ** (hop / n_hops)) for hop in range(1, n_hops)), n_shards)
        )

    def parcels(
        self, block: int, keys: np.ndarray, *amounts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a block's sorted, unsigned ``keys`` and their ``amounts`` for the first hop."""
        matrix = np.array(amounts, np.int64).reshape(len(amounts), len(keys))
        return _build_shard_messages(block, keys, matrix, self.widths[0])

    def deliver(self, messages_df: DataFrame) -> RoutedMessages:
        """Route the blocks' messages to the shards. A relay gets about as many keys as a shard."""
        relay_inputs = []
        for width, next_width in pairwise(self.widths):
            salt = F.pmod(F.xxhash64("block"), math.ceil(self.widths[-1] / width))
            relay_inputs.append(
                checkpoint(
                    messages_df.withColumn("relay", salt * width + F.col("shard"))
                )
            )
            messages_df = _aggregate_and_forward(relay_inputs[-1], next_width)
        return RoutedMessages(messages_df, relay_inputs)
