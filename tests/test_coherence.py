"""Test coherence scores for new units against a brute-force reference."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import mean

import pytest

from tests.building import make_word_sets_df
from tests.comparing import rows, measure_shuffle_write
from tests.test_counting import (
    make_uniform_word_sets,
    reference_counts,
    make_skewed_word_sets,
)
from wordkin.operators.words import coherence
from wordkin.sources.tables import create_local_dataframe


def test_coherence_matches_brute_force_when_frequent_words_are_salted(
    cramped_spark, monkeypatch
):
    monkeypatch.setattr(coherence, "USES_PER_BUCKET", 10)
    long_unit = {f"w{n}" for n in range(300)}
    archive = [*make_skewed_word_sets(1, 300), long_unit]
    new_units = [*make_skewed_word_sets(2, 200), long_unit]
    counts = reference_counts(archive, 1) + reference_counts(archive, 2)
    expected = []
    for unit_id, words in enumerate(new_units):
        pmi_scores = [
            math.log(counts[a, b] * len(archive) / (counts[a,] * counts[b,]))
            for a, b in combinations(sorted(words), 2)
            if counts[a, b]
        ]
        expected.append(
            (
                unit_id,
                len(pmi_scores),
                pytest.approx(mean(pmi_scores), abs=1e-9) if pmi_scores else None,
            )
        )

    new_df = create_local_dataframe(
        cramped_spark, enumerate(map(list, new_units)), "id int, words array<string>"
    )
    actual_df = coherence.score_units(make_word_sets_df(cramped_spark, archive), new_df)
    assert rows(actual_df.select("id", "n_seen", "coherence")) == expected


def test_new_unit_pairs_are_not_shuffled_individually(shuffling_spark):
    # The archive's pairs are shuffled in both runs, so they cancel out in the difference.
    archive_df, *new_dfs = (
        make_word_sets_df(shuffling_spark, make_uniform_word_sets(n, 80, 200))
        for n in (40, 50, 100)
    )
    small_shuffle, large_shuffle = (
        measure_shuffle_write(coherence.score_units(archive_df, df)) for df in new_dfs
    )
    assert large_shuffle - small_shuffle < 50 * math.comb(80, 2) / 10
