"""Test the generic operators on skewed data, where one key has at least a third of the rows."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, physical_plan, rows
from wordkin.operators import ranking
from wordkin.operators.arrays import sum_arrays
from wordkin.operators.lookup import BROADCAST_SETTING, Lookup
from wordkin.sources.tables import create_local_dataframe


def make_skewed_facts_df(spark, n_rows=6000):
    return spark.range(n_rows).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


def sizes(facts_df):
    return Lookup.of(
        facts_df.where("NOT key <=> 9").groupBy("key").count(), load="count"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(any_spark, how):
    facts_df = make_skewed_facts_df(any_spark)
    lookup = sizes(facts_df)
    assert_same_rows(
        lookup.join(facts_df, "key", how), facts_df.join(lookup.table, "key", how)
    )


def test_lookup_supports_null_safe_join(any_spark):
    facts_df = make_skewed_facts_df(any_spark)
    matched_df = (
        sizes(facts_df).join(facts_df, "key", match_nulls=["key"]).where("key IS NULL")
    )
    assert matched_df.count() == facts_df.where("key IS NULL").count() > 0


def test_lookup_over_broadcast_limit_shuffles_and_salts_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = make_skewed_facts_df(session)
    lookup = sizes(facts_df)

    session.conf.set(BROADCAST_SETTING, lookup.n_bytes)
    assert "ShuffledHashJoin" not in physical_plan(lookup.join(facts_df, "key"))
    session.conf.set(BROADCAST_SETTING, lookup.n_bytes - 1)
    joined_df = lookup.join(facts_df, "key")
    assert "ShuffledHashJoin" in physical_plan(joined_df)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 0.2 * facts_df.count()


def test_lookup_too_large_to_hash_uses_sort_merge_join(shuffling_spark):
    facts_df = make_skewed_facts_df(shuffling_spark)
    lookup = sizes(facts_df)
    joined_df = replace(lookup, n_bytes=10**12).join(facts_df, "key")
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, lookup.join(facts_df, "key"))


def test_join_stored_shuffles_only_rows_with_rare_keys(cramped_spark):
    facts_df = cramped_spark.range(6000).selectExpr(
        "id", "if(id < 5000, nullif(id % 4, 0), id) key"
    )
    lookup = sizes(facts_df)
    joined_df = lookup.join_stored(facts_df, "key", match_nulls=["key"])
    assert not lookup.is_small
    assert "LeftAnti" in physical_plan(joined_df).split("ShuffledHashJoin")[1]
    assert_same_rows(joined_df, lookup.join(facts_df, "key", match_nulls=["key"]))


def test_lookup_size_includes_variable_length_values(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS text", "sequence(1L, 500L) AS v"
    )
    assert 50_000 < Lookup.of(df).n_bytes < 52_000
    with pytest.raises(TypeError, match="cannot measure"):
        Lookup.of(df.selectExpr("array(text) AS texts"))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    facts_df = make_skewed_facts_df(spark).where("key IN (0, 1)")
    result_df = ranking.top_k_per_group(facts_df, ["key"], [F.desc("id")], k)
    ids_by_key = {
        key: sorted(
            (i for i, row_key in rows(facts_df) if row_key == key), reverse=True
        )
        for key in (0, 1)
    }
    expected = [
        (i, key, rank)
        for key in ids_by_key
        for rank, i in enumerate(ids_by_key[key][:k], 1)
    ]
    assert rows(result_df) == sorted(expected)


def test_top_k_per_group_limits_groups_before_shuffle(spark):
    plan = physical_plan(
        ranking.top_k_per_group(make_skewed_facts_df(spark), ["key"], ["id"], 10)
    )
    assert "row_number(), 10, Partial" in plan.split("Exchange")[1]


def test_exact_medians(any_spark):
    rng = np.random.default_rng(0)
    groups = {
        0: rng.lognormal(size=60_000),
        1: rng.normal(size=20_001),
        2: np.repeat([1.0, 5.0], 5000),
        3: np.repeat([1.0, 2.0, 9.0], [10, 5000, 10]),
        4: np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    records = [(key, float(value)) for key, group in groups.items() for value in group]
    df = create_local_dataframe(any_spark, records, "key int, value double")
    actual = dict(
        ranking.exact_medians(df, "key", "value").select("key", "median").collect()
    )
    assert actual == {key: np.median(group) for key, group in groups.items()}


def test_correlations_with_weights_and_ties(any_spark):
    rng = np.random.default_rng(1)
    x = np.where(rng.random(400) < 0.4, 0.0, rng.normal(size=400).round(1)) + 1e6
    y = (x + rng.normal(size=400)).round()
    weighted_pdf = pd.DataFrame({"x": x, "y": y, "n": rng.integers(1, 5, 400)})
    df = create_local_dataframe(
        any_spark, weighted_pdf.itertuples(index=False), "x double, y double, n bigint"
    )
    expanded_pdf = (
        weighted_pdf.loc[weighted_pdf.index.repeat(weighted_pdf.n), ["x", "y"]] - 1e6
    )
    expected = (
        len(expanded_pdf),
        expanded_pdf.corr().x.y,
        expanded_pdf.rank().corr().x.y,
    )
    assert rows(ranking.correlations(df, "x", "y", "n")) == [
        pytest.approx(expected, 1e-9)
    ]


def test_correlations_are_null_for_constant_column(spark):
    df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "x double, y double"
    )
    assert rows(ranking.correlations(df, "x", "y")) == [(3, None, None)]


@pytest.mark.parametrize("n_partitions", [1, 70])
def test_sum_arrays_with_and_without_tree_aggregation(spark, n_partitions):
    def compute_partial_sums(batches):
        return (
            np.array([batch.num_rows, batch["id"].to_numpy().sum()])
            for batch in batches
        )

    df = spark.range(50, numPartitions=n_partitions)
    assert sum_arrays(df, compute_partial_sums, 2).tolist() == [50, 1225]


def test_global_row_numbers_are_ordered_across_partitions(shuffling_spark):
    numbered_df = ranking.with_global_row_number(
        make_skewed_facts_df(shuffling_spark), ["key", "id"], "number"
    )
    assert [row[2] for row in rows(numbered_df.select("key", "id", "number"))] == list(
        range(6000)
    )
    assert numbered_df.rdd.getNumPartitions() > 1
