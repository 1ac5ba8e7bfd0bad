"""Tokenize documents into blocks and compute corpus-wide counts of each block's words and bigrams.

N-grams are counted by 64-bit hash, without pruning. Each block sends its local counts to the
n-grams' shards and receives the global totals, so one shuffle serves both training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm import exchange
from wordkin.llm.batches import (
    TokenizedTexts,
    factorize_hashes,
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from wordkin.llm.exchange import PARCEL_SCHEMA, REPLY_SCHEMA, KeyAggregate, ShardRouting
from wordkin.llm.pitman_yor import bigram_keys
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics
from wordkin.runtime.session import get_task_slots

# End-of-text token, also the context of the first word. Safe because no word contains a space.
END = " "

BLOCK_BYTES = 8 << 20
TOKENS_PER_SHARD = 1 << 20
WORDS_PER_SHARD = 1 << 19

BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, tokens binary, "
    "n_words long, n_tokens long, n_training long"
)


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
        tokenized = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        hashes = hash_strings(pa.concat_arrays([tokenized.vocabulary, pa.array([END])]))
        words, inverse = factorize_hashes(hashes)
        tokens = np.insert(
            inverse[tokenized.codes],
            lengths_to_offsets(tokenized.lengths)[1:],
            inverse[-1],
        )
        lengths = tokenized.lengths + 1
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": [is_training],
                "lengths": [lengths],
                "words": [exchange.pack(words)],
                "tokens": [exchange.pack(tokens)],
                "n_words": [len(words)],
                "n_tokens": [len(tokens)],
                "n_training": [lengths[is_training].sum()],
            }
        )


def get_word_hashes(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the sorted hashes of a block's distinct words."""
    return exchange.unpack(block["words"][0]).view(np.uint64)


@dataclass(frozen=True)
class BlockNgrams:
    """The sorted ``keys`` of a block's distinct n-grams, with the key index of each word and token.

    ``bigrams`` holds each key's context and word as indices into ``words``, or -1 for unigram keys.
    """

    words: np.ndarray
    tokens: np.ndarray
    keys: np.ndarray
    key_of_word: np.ndarray
    key_of_token: np.ndarray
    bigrams: np.ndarray

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch) -> BlockNgrams:
        words = get_word_hashes(block)
        tokens = exchange.unpack(block["tokens"][0])
        contexts = np.roll(tokens, 1)
        hashes = np.concatenate([words, bigram_keys(words, contexts, tokens)])
        keys, inverse = factorize_hashes(hashes)
        key_of_word, key_of_token = np.split(inverse, [len(words)])
        bigrams = np.full((2, len(keys)), -1, np.int32)
        bigrams[0, key_of_token], bigrams[1, key_of_token] = contexts, tokens
        return cls(words, tokens, keys, key_of_word, key_of_token, bigrams)


def _build_count_messages(
    blocks: Iterator[pa.RecordBatch], route: ShardRouting
) -> Iterator[pa.RecordBatch]:
    for block in exchange.iter_rows(blocks):
        ngrams = BlockNgrams.of(block)
        is_training = np.repeat(
            flatten_lists(block["trains"]), flatten_lists(block["lengths"])
        )
        counts = np.bincount(
            ngrams.key_of_token[is_training], minlength=len(ngrams.keys)
        )
        counts[ngrams.key_of_word] = np.bincount(
            ngrams.tokens[is_training], minlength=len(ngrams.words)
        )
        yield route.parcels(block["block"][0].as_py(), ngrams.keys, counts)


def _assign_single_owner(answers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``answers[places]``, keeping the owner flag (low bit) for one requester per key."""
    results = answers[places] & ~1
    owners = np.empty(len(answers), np.intp)
    owners[places] = np.arange(len(places))
    results[owners] = answers
    return results


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    agg = KeyAggregate.of(parcels)
    return exchange.build_replies(
        parcels, _assign_single_owner(2 * agg.sums[0] + 1, agg.places)
    )


def read_totals(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the total for each of a block's keys, and whether the block is its sole owner."""
    flagged_totals = exchange.decode_replies(replies)
    return flagged_totals >> 1, (flagged_totals & 1).astype(bool)


@dataclass(frozen=True)
class CountedCorpus:
    """Checkpointed ``blocks``, their n-gram ``totals``, and the shard routing for their words."""

    blocks: DataFrame
    totals: DataFrame
    n_training: int
    word_route: ShardRouting

    @classmethod
    def of(cls, texts_df: DataFrame) -> CountedCorpus:
        """Tokenize all ``(doc_id, text, trains)`` rows, counting n-grams in training rows only."""
        tokenized_df = texts_df.mapInArrow(_tokenize, BLOCK_SCHEMA)
        blocks_df, metrics = checkpoint_with_metrics(
            tokenized_df.withColumn("block", F.monotonically_increasing_id()),
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in ("n_words", "n_tokens", "n_training")
            },
        )
        min_shards = get_task_slots(texts_df.sparkSession)
        route = ShardRouting.to(
            max(metrics["n_tokens"] // TOKENS_PER_SHARD, min_shards)
        )
        routed = route.deliver(
            blocks_df.mapInArrow(
                partial(_build_count_messages, route=route), PARCEL_SCHEMA
            )
        )
        replies_df = routed.parcels.groupBy("shard").applyInArrow(
            _aggregate_counts, REPLY_SCHEMA
        )
        totals_df = checkpoint(routed.answer(replies_df, _assign_single_owner))
        word_route = ShardRouting.to(
            max(metrics["n_words"] // WORDS_PER_SHARD, min_shards)
        )
        return cls(blocks_df, totals_df, metrics["n_training"], word_route)
