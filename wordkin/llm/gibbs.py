"""Run the Gibbs sweeps of :mod:`wordkin.llm.pitman_yor` over a corpus, one Spark job per sweep.

Each bigram with more than one possible seating is owned by one block, which resamples it. The word
shards aggregate the results, resample the parent restaurant, and reply with each word's new totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm import exchange
from wordkin.llm.exchange import (
    PARCEL_SCHEMA,
    REPLY_SCHEMA,
    KeyAggregate,
    ShardRouting,
    pack,
    unpack,
)
from wordkin.llm.gram_counts import (
    CountedCorpus,
    BlockNgrams,
    read_totals,
    get_word_hashes,
)
from wordkin.llm.pitman_yor import Counts, Prior, Sweep
from wordkin.runtime.scratch import checkpoint_with_metrics

BLOCK_COUNTS_SCHEMA = (
    "block long, words binary, word_counts binary, bigrams binary, n_owned long"
)
SWEEP_RESULT_SCHEMA = f"{REPLY_SCHEMA}, popularity long, customers long, tables long"

# Popularities are summed as fixed-point integers so the total is independent of summation order.
POPULARITY_UNIT = 2.0**-12


def _select_owned_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Select the repeated bigrams a block owns, their words, and the vocabulary words it owns."""
    ngrams, (totals, is_owned) = BlockNgrams.of(block), read_totals(replies)
    repeated = np.flatnonzero(is_owned & (totals > 1) & (ngrams.bigrams[0] >= 0))
    word_counts = np.stack([totals, totals * is_owned])[:, ngrams.key_of_word]
    is_needed = word_counts[1] > 0
    is_needed[ngrams.bigrams[:, repeated]] = True
    bigrams = (np.cumsum(is_needed) - 1)[ngrams.bigrams[:, repeated]]
    return pa.table(
        {
            "block": block["block"],
            "words": [pack(ngrams.words[is_needed])],
            "word_counts": [pack(word_counts[:, is_needed])],
            "bigrams": [pack(np.vstack([bigrams, totals[repeated]]))],
            "n_owned": [np.count_nonzero(word_counts[1])],
        }
    )


def _resample_block_seating(
    share: pa.Table, replies: pa.Table, sweep: Sweep | None, route: ShardRouting
) -> pa.Table:
    """Resample a block's seating and sum it by word. Initially, each customer has its own table."""
    words, (word_counts, owned_counts) = get_word_hashes(share), unpack(
        share["word_counts"][0]
    ).reshape(2, -1)
    *bigrams, customers = unpack(share["bigrams"][0]).reshape(3, -1)
    tables = customers
    if sweep is not None and len(words):
        counts = Counts(words, word_counts, np.stack(bigrams), customers)
        tables = sweep.reseat(counts, exchange.decode_replies(replies).reshape(-1, 2).T)
    joined_counts = (
        np.bincount(word_idx, customers - tables, len(words)).astype(int)
        for word_idx in bigrams
    )
    return pa.table(
        route.parcels(share["block"][0].as_py(), words, owned_counts, *joined_counts)
    )


def _resample_parent_seating(parcels: pa.Table, sweep: Sweep) -> pa.Table:
    """Return a shard's replies, plus a row with a null ``block`` holding its seating and totals."""
    agg = KeyAggregate.of(parcels)
    words = agg.keys.view(np.int64)
    joined_counts = agg.sums[1:]
    customers = agg.sums[0] - agg.sums[2]
    shard_summary = {
        "shard": parcels["shard"][:1],
        "numbers": [
            pack(np.vstack([words, joined_counts])[:, joined_counts.any(axis=0)])
        ],
        "popularity": [
            int(np.ceil(sweep.popularity(words, customers) / POPULARITY_UNIT).sum())
        ],
        "customers": [customers.sum()],
        "tables": [sweep.seat_parent(words, customers).sum()],
    }
    rows = exchange.build_replies(parcels, joined_counts.T[agg.places]), pa.table(
        shard_summary
    )
    return pa.concat_tables(rows, promote_options="default")


def sample(corpus: CountedCorpus, prior: Prior) -> Iterator[tuple[Sweep, DataFrame]]:
    """Yield Gibbs sweeps indefinitely, each with its starting seating (one row per shard)."""
    owned_counts_df, metrics = checkpoint_with_metrics(
        exchange.cogroup(
            corpus.blocks,
            corpus.totals,
            "block",
            _select_owned_counts,
            BLOCK_COUNTS_SCHEMA,
        ),
        n_words="coalesce(sum(n_owned), 0)",
    )
    n_words = metrics["n_words"]
    rng = np.random.default_rng(0)
    sweep, replies_df, route = None, corpus.totals.limit(0), corpus.word_route
    for sweep_idx in count():
        resample_fn = partial(_resample_block_seating, sweep=sweep, route=route)
        routed = route.deliver(
            exchange.cogroup(
                owned_counts_df, replies_df, "block", resample_fn, PARCEL_SCHEMA
            )
        )
        tables = sweep.parent_tables if sweep else n_words
        gamma_sample = rng.gamma(prior.parent_strength / prior.parent_discount + tables)
        sweep = Sweep(
            prior,
            sweep_idx,
            n_words,
            prior.parent_discount * gamma_sample / (n_words + 1),
        )
        shards = routed.parcels.groupBy("shard")
        result_df, totals = checkpoint_with_metrics(
            shards.applyInArrow(
                lambda parcels: _resample_parent_seating(parcels, sweep),
                SWEEP_RESULT_SCHEMA,
            ),
            total_popularity=f"coalesce(sum(popularity), 1) * {POPULARITY_UNIT}D",
            parent_customers="coalesce(sum(customers), 0)",
            parent_tables="coalesce(sum(tables), 0)",
        )
        sweep, replies_df = replace(sweep, **totals), routed.answer(
            result_df.filter("block IS NOT NULL")
        )
        yield sweep, result_df.filter("block IS NULL").select("shard", "numbers")


def _build_word_requests(
    blocks: Iterator[pa.RecordBatch], route: ShardRouting
) -> Iterator[pa.RecordBatch]:
    for block in exchange.iter_rows(blocks):
        yield route.parcels(block["block"][0].as_py(), get_word_hashes(block))


def _build_seating_replies(
    parcels: pa.Table, seatings: pa.Table, n_sweeps: int
) -> pa.Table:
    agg = KeyAggregate.of(parcels)
    joined_counts = np.zeros((len(agg.keys), n_sweeps, 2), np.int64)
    for sweep, packed in zip(seatings["sweep"].to_numpy(), seatings["numbers"]):
        seating = unpack(packed).reshape(3, -1)
        joined_counts[np.searchsorted(agg.keys, seating[0].view(np.uint64)), sweep] = (
            seating[1:].T
        )
    return exchange.build_replies(parcels, joined_counts[agg.places])


def look_up_seatings(corpus: CountedCorpus, seatings: Sequence[DataFrame]) -> DataFrame:
    """Return replies with both counts (as context and as word) of each block's words per seating."""
    request_fn = partial(_build_word_requests, route=corpus.word_route)
    requests_df = corpus.blocks.select("block", "words").mapInArrow(
        request_fn, PARCEL_SCHEMA
    )
    routed = corpus.word_route.deliver(requests_df)
    sweep_dfs = (
        df.withColumn("sweep", F.lit(sweep)) for sweep, df in enumerate(seatings)
    )
    seatings_df = reduce(DataFrame.union, sweep_dfs)
    reply_fn = partial(_build_seating_replies, n_sweeps=len(seatings))
    return routed.answer(
        exchange.cogroup(routed.parcels, seatings_df, "shard", reply_fn, REPLY_SCHEMA)
    )
