"""Lookup joins that choose a strategy based on table size and join key skew."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics
from wordkin.runtime.session import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions

log = logging.getLogger(__name__)

BROADCAST_SETTING = "spark.wordkin.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
# Building a broadcast uses several times its size in memory, and several may be built concurrently.
HEAP_PER_BROADCAST_BYTE = 24

# Hot keys are salted so that each bucket holds at most a quarter of an average task's load.
PARTS_PER_TASK = 4
MAX_HASHED_BYTES_PER_TASK = 32 << 20


def broadcast_budget(spark: SparkSession) -> int:
    """Return the configured broadcast budget in bytes, or a default capped by the heap size."""
    configured = spark.conf.get(BROADCAST_SETTING, None)
    if configured is not None:
        return int(configured)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, heap_bytes // HEAP_PER_BROADCAST_BYTE)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or -1 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return broadcast_budget(spark)


def _field_size_sql(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({field.name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({field.name}), 0)"
    if data_type.typeName() in ("array", "map", "struct"):
        raise TypeError(f"cannot measure the column {field.simpleString()}")
    return "8"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table for joins with larger fact tables.

    Tables within the broadcast threshold are broadcast. Larger tables use a shuffle join, with each
    hot key salted in proportion to its share of the load.
    """

    _rows: DataFrame
    n_rows: int
    n_bytes: int
    total_load: float
    measures: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame, load: str = "1", **measures: str) -> Lookup:
        """Checkpoint ``table`` and collect its size statistics.

        ``load`` is a SQL expression proportional to the number of fact rows matching each row.
        ``measures`` are additional SQL aggregates to compute in the same pass.
        """
        row_bytes = " + ".join(["24L", *map(_field_size_sql, table.schema)])
        checkpointed, metrics = checkpoint_with_metrics(
            table.withColumn("_load", F.expr(f"double({load})")),
            _n_rows="count(*)",
            _n_bytes=f"coalesce(sum({row_bytes}), 0)",
            _total_load="coalesce(sum(_load), 0)",
            **measures,
        )
        sizes = [metrics.pop(name) for name in ("_n_rows", "_n_bytes", "_total_load")]
        return cls(checkpointed, *sizes, metrics)

    @property
    def table(self) -> DataFrame:
        return self._rows.drop("_load")

    @property
    def is_small(self) -> bool:
        """Whether the table will be broadcast."""
        return self.n_bytes <= broadcast_limit(self._rows.sparkSession)

    @property
    def broadcasts_most(self) -> bool:
        """Whether :meth:`join_stored` preserves the partitioning and order of most fact rows."""
        return self.is_small or self._head_and_tail is not None

    @cached_property
    def _head_and_tail(self) -> tuple[Lookup, Lookup] | None:
        """The hot rows and the long tail, if the hot rows can be broadcast and match most facts."""
        limit = broadcast_limit(self._rows.sparkSession)
        if limit <= 0:
            return None
        # Assuming average row size, rows above this load use at most half the broadcast limit.
        is_hot = F.col("_load") > self.total_load / (
            self.n_rows * limit / self.n_bytes / 2
        )
        head = Lookup.of(self._rows.filter(is_hot), load="_load")
        if not head.is_small or head.total_load < self.total_load / 2:
            return None
        tail_load = self.total_load - head.total_load
        return head, replace(
            self, _rows=self._rows.filter(~is_hot), total_load=tail_load
        )

    def select(self, *columns: Column | str) -> Lookup:
        """Rename, drop or recompute columns. Size statistics are reused, so rows must not widen."""
        expressions = (
            F.expr(column) if isinstance(column, str) else column for column in columns
        )
        return replace(self, _rows=self._rows.select(*expressions, "_load"))

    def join(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        match_nulls: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``facts`` with this table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Join keys in ``match_nulls`` use null-safe equality. The salt is a hash of the ``spread_by``
        columns (all columns by default). This is deterministic under task retries, but duplicate
        rows get the same salt.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return _equi_join(
                facts, F.broadcast(self.table), join_keys, how, match_nulls
            )
        log.info(
            "joining on %s by shuffle, as the table has %d bytes",
            join_keys,
            self.n_bytes,
        )
        return self._join_salted(
            facts, join_keys, how, match_nulls, spread_by or facts.columns
        )

    def stored(self, facts: DataFrame) -> DataFrame:
        """Prepare ``facts`` for :meth:`join_stored` by checkpointing it if it may be read twice."""
        is_read_once = self.is_small or broadcast_limit(facts.sparkSession) <= 0
        return facts if is_read_once else checkpoint(facts)

    def join_stored(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        match_nulls: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner or left :meth:`join` on unique keys. ``facts`` must be cheap to read twice.

        If the table is too large to broadcast but its hot keys match most fact rows (e.g. the most
        frequent words in a vocabulary), those keys are broadcast and only the rest are shuffled.
        """
        if self.is_small or self._head_and_tail is None:
            return self.join(facts, on, how, match_nulls)
        head, tail = self._head_and_tail
        unmatched = head.join(facts, on, "left_anti", match_nulls)
        matched = head.join(facts, on, "inner", match_nulls)
        return matched.unionByName(tail.join(unmatched, on, how, match_nulls))

    def _join_salted(
        self,
        facts: DataFrame,
        join_keys: list[str],
        how: str,
        match_nulls: Sequence[str],
        spread_by: Sequence[str],
    ) -> DataFrame:
        spark = facts.sparkSession
        # Fewer than n_buckets keys can exceed one bucket's load, which bounds the broadcast size.
        n_buckets = PARTS_PER_TASK * get_shuffle_partitions(spark)
        bucket_load = max(self.total_load / n_buckets, 1.0)
        bucket_counts = self._rows.groupBy(join_keys).agg(
            F.expr(f"ceil(sum(_load) / {bucket_load}D) AS _parts")
        )
        hot_keys = F.broadcast(bucket_counts.filter("_parts > 1"))

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_buckets = _equi_join(df, hot_keys, join_keys, "left", match_nulls)
            return with_buckets.selectExpr(*df.columns, f"{salt_sql} AS _salt")

        salted_lookup = add_salt(
            self.table, "explode(sequence(0L, coalesce(_parts, 1) - 1))"
        )
        salted_facts = add_salt(
            facts, f"coalesce(pmod(xxhash64({', '.join(spread_by)}), _parts), 0)"
        )
        # A shuffle hash join avoids sorting the fact table, but cannot spill to disk.
        fits_in_memory = self.n_bytes <= MAX_HASHED_BYTES_PER_TASK * int(
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        joined = _equi_join(
            salted_facts,
            salted_lookup.hint(strategy),
            [*join_keys, "_salt"],
            how,
            match_nulls,
        )
        return joined.drop("_salt")


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: Sequence[str] = (),
) -> DataFrame:
    """Join on columns with matching names, keeping only the left side's join keys."""
    if not match_nulls:
        return left.join(right, list(join_keys), how)
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = (
        f"{key} {'<=>' if key in match_nulls else '='} {aliases[key]}"
        for key in join_keys
    )
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())
