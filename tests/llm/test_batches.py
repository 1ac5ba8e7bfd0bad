"""Property-based tests of the array helpers against plain Python equivalents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wordkin.llm import batches, exchange

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé😀")))
def test_tokenizer_splits_only_on_ascii_whitespace(texts):
    tokenized = batches.TokenizedTexts.of(pa.array(["sliced off", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert (
        batches.to_list_array(
            tokenized.vocabulary.take(tokenized.codes), tokenized.lengths
        ).to_pylist()
        == expected
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_split_by_budget_covers_all_items_with_bounded_chunks(costs, budget):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in batches.split_by_budget(np.array(costs, int), budget)
    ]
    assert sum(chunks, []) == costs
    assert all(sum(chunk) - max(chunk) <= budget for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_distinguishes_low_bits(values):
    uniques, codes = batches.factorize_hashes(np.array(values, np.uint64))
    assert (uniques.tolist(), uniques[codes].tolist()) == (sorted(set(values)), values)


@hypothesis_settings
@given(st.lists(st.integers(0, 70_000)) | st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert (
        exchange.unpack(pa.scalar(exchange.pack(np.array(numbers, np.int64)))).tolist()
        == numbers
    )


@hypothesis_settings
@given(st.integers(1, 2**31))
def test_routing_reaches_all_shards_with_bounded_fan_out(n_shards):
    widths = exchange.ShardRouting.to(n_shards).widths
    assert widths[-1] == n_shards and (len(widths) == 1) == (
        n_shards <= exchange.MAX_FAN_OUT
    )
    assert all(
        1 <= b / a <= 1.01 * exchange.MAX_FAN_OUT for a, b in pairwise((1, *widths))
    )


@hypothesis_settings
@given(st.lists(st.sets(st.integers(0, 9) | st.integers(0, 2**64 - 1)), min_size=1))
def test_key_aggregate_sums_values_across_batches(blocks):
    sorted_keys = (np.array(sorted(block), np.uint64) for block in blocks)
    routing = exchange.ShardRouting.to(3)
    record_batches = [
        routing.parcels(i, keys, np.full(len(keys), 2**40))
        for i, keys in enumerate(sorted_keys)
    ]
    aggregate = exchange.KeyAggregate.of(pa.Table.from_batches(record_batches))
    input_keys = [key for block in blocks for key in sorted(block)]
    assert aggregate.keys[aggregate.places].tolist() == input_keys
    assert aggregate.sums.ravel().tolist() == [
        input_keys.count(key) << 40 for key in sorted(set(input_keys))
    ]
