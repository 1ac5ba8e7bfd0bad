"""Exact order statistics that avoid shuffling an entire group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics
from wordkin.runtime.session import get_shuffle_partitions

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY, so these quantiles bound the median.
SKETCH_ACCURACY = 10_000
MEDIAN_BRACKET = (0.4995, 0.5005)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    For small ``k``, Spark applies the window group limit both before and after the shuffle, so each
    task sends at most ``k`` rows per group. For larger ``k``, a salted first pass has the same effect.
    """

    def select_top_k(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = select_top_k(
            df,
            [
                *group_cols,
                F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(spark)),
            ],
        )
    return select_top_k(df, group_cols)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number, ordered by ``order_by``. Reads ``df`` twice.

    Each range partition is numbered independently; only partition sizes and first ids are collected.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    n_preceding = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def cumulative_counts(
    df: DataFrame, group_col: str, value_col: str, weight: str = "1"
) -> DataFrame:
    """Compute cumulative counts over the sorted distinct values of each group.

    Returns ``group_col`` and ``value_col`` with ``n_equal``, ``n_below`` and the group's
    ``n_total``. Running sums are computed within range partitions; only the partition subtotals are
    combined per group.
    """
    value_counts = df.groupBy(group_col, value_col).agg(
        F.expr(f"sum({weight}) AS n_equal")
    )
    # Range boundaries come from a random sample, so checkpoint to keep both reads consistent.
    partitioned = checkpoint(
        value_counts.repartitionByRange(group_col, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(group_col, "_range").agg(
        F.expr("sum(n_equal) AS n")
    )
    offsets = subtotals.selectExpr(
        group_col,
        "_range",
        "n",
        f"sum(n) OVER (PARTITION BY {group_col} ORDER BY _range) - n AS _offset",
        f"sum(n) OVER (PARTITION BY {group_col}) AS n_total",
    )
    running_sum = (
        f"sum(n_equal) OVER (PARTITION BY {group_col}, _range ORDER BY {value_col})"
    )
    with_offsets = Lookup.of(offsets, load="n").join(
        partitioned, [group_col, "_range"], match_nulls=[group_col]
    )
    return with_offsets.selectExpr(
        group_col,
        value_col,
        "n_equal",
        f"_offset + {running_sum} - n_equal AS n_below",
        "n_total",
    )


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` and size ``n_total``. Reads ``df`` twice.

    Approximate quantiles first bound the median. Clamping values to those bounds preserves the
    median and lets partial aggregation combine all but 0.1% of the rows before the shuffle.
    """
    bounds_sql = (
        f"percentile_approx({value_col}, array{MEDIAN_BRACKET}, {SKETCH_ACCURACY})"
    )
    bounds = df.groupBy(group_col).agg(
        F.expr(f"{bounds_sql} AS bracket"), F.expr("count(*) AS n")
    )
    clamped = (
        Lookup.of(bounds, load="n")
        .select(group_col, "bracket")
        .join(df.filter(f"{value_col} IS NOT NULL"), group_col, match_nulls=[group_col])
        .selectExpr(
            group_col,
            f"least(greatest({value_col}, bracket[0]), bracket[1]) AS {value_col}",
        )
    )
    middle_values = cumulative_counts(clamped, group_col, value_col).filter(
        "2 * n_below <= n_total AND n_total <= 2 * (n_below + n_equal)"
    )
    return middle_values.groupBy(group_col, "n_total").agg(
        F.avg(value_col).alias("median")
    )


def _weighted_correlation(
    df: DataFrame, column_pairs: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return one row with total weight ``n_rows`` and a correlation per pair of centered columns."""

    def correlation_sql(x: str, y: str) -> str:
        denominator = f"sqrt(sum(n * {x} * {x}) * sum(n * {y} * {y}))"
        coefficient = f"least(greatest(sum(n * {x} * {y}) / {denominator}, -1D), 1D)"
        return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {coefficient} END"

    expressions = (
        f"{correlation_sql(*pair)} AS {name}" for name, pair in column_pairs.items()
    )
    return df.selectExpr("coalesce(sum(n), 0) AS n_rows", *expressions)


def correlations(df: DataFrame, x: str, y: str, weight: str = "1") -> DataFrame:
    """Return one row with ``n_rows`` and the ``pearson`` and ``spearman`` correlations.

    Correlations are null if either column is constant. ``weight`` is a frequency weight, and tied
    values get their average rank.
    """
    observations, means = checkpoint_with_metrics(
        df.selectExpr(f"{x} AS x", f"{y} AS y", f"bigint({weight}) AS n"),
        x="coalesce(sum(n * x) / sum(n), 0D)",
        y="coalesce(sum(n * y) / sum(n), 0D)",
    )
    stacked = observations.selectExpr("stack(2, 0, x, 1, y) AS (axis, value)", "n")
    ranks = Lookup.of(
        cumulative_counts(stacked, "axis", "value", "n").selectExpr(
            "axis", "value", "n_equal", "n_below + (n_equal - n_total) / 2 AS rank"
        ),
        load="n_equal",
    )
    ranked = observations
    for axis, name in enumerate("xy"):
        rank_lookup = ranks.select("axis", f"value AS {name}", f"rank AS rank_{name}")
        ranked = rank_lookup.join(
            ranked.withColumn("axis", F.lit(axis)), ["axis", name]
        )
    centered = ranked.withColumns({name: F.col(name) - means[name] for name in "xy"})
    return _weighted_correlation(
        centered, {"pearson": ("x", "y"), "spearman": ("rank_x", "rank_y")}
    )
