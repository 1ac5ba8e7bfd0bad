"""Versioned corpus storage with incremental file upserts and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.jobs.tables import (
    PAIR_COUNTS,
    UpsertTable,
    commit_counts,
    read_stored_counts,
)
from wordkin.operators.lookup import Lookup
from wordkin.operators.words import units
from wordkin.operators.words.counts import Counts
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics
from wordkin.sources.folder import read_folder
from wordkin.sources.sequence_file import is_corpus_folder, read_corpus
from wordkin.sources.versioned import Snapshot, VersionedStore, TableWrite

FILES = UpsertTable("files", "file_name")
# Hadoop's readers skip names that start with an underscore.
DELIVERIES = "_deliveries"

UPSERT_OUTCOME_SQL = """
    CASE WHEN old_content IS NULL THEN 'inserted'
         WHEN old_content = content THEN 'unchanged'
         ELSE 'updated' END
"""
IS_CHANGE = "outcome != 'unchanged'"

POSTS_TABLE = "posts"
UNDATED = "undated"


def _extract_word_sets(corpus_df: DataFrame, unit: str) -> DataFrame:
    return units.word_sets(units.split_units(units.extract_posts(corpus_df), unit))


def _commit_changes(snapshot: Snapshot, changed_df: DataFrame) -> None:
    new_df = changed_df.select("file_name", "content")
    write = FILES.put(snapshot, new_df)
    unit = snapshot.notes.get("unit")
    if unit is None:
        snapshot.commit(write)
    else:
        removed_df = _extract_word_sets(
            changed_df.selectExpr("old_content AS content"), unit
        )
        commit_counts(
            snapshot,
            Counts.of_change(removed_df, _extract_word_sets(new_df, unit)),
            write,
        )


class Archive:
    """A versioned corpus that also maintains counts if created with a unit.

    Files and counts are committed atomically, so they stay consistent if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)

    def exists(self) -> bool:
        return self.store.latest().version > 0

    def create(self, corpus_df: DataFrame, unit: str | None = None) -> None:
        """Commit the first version, including counts per ``unit`` if specified."""
        if self.exists():
            raise FileExistsError(f"{self.store.root} already holds an archive")
        if self.store.foreign_names():
            raise FileExistsError(
                f"{self.store.root} holds other files, which an archive would hide"
            )
        snapshot = self.store.at(0)
        write = FILES.put(snapshot, corpus_df.select("file_name", "content"))
        if unit is None:
            snapshot.commit(write)
        else:
            commit_counts(
                snapshot,
                Counts.of(_extract_word_sets(corpus_df, unit)),
                write,
                unit=unit,
            )

    def _files(self, snapshot: Snapshot) -> DataFrame:
        return FILES.read(snapshot)

    def corpus(self) -> DataFrame:
        """Return the latest ``(file_name, content)`` for each file."""
        return self._files(self.store.latest())

    def counts(self) -> Counts:
        """Return the stored counts for :meth:`corpus`. Requires an archive created with a unit."""
        return read_stored_counts(self.store.latest())

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Upsert files by name and return the ``outcome`` for each input file.

        The outcome is ``inserted``, ``updated`` or ``unchanged``. Only changed files are written
        and counted, so repeating a batch does not create a new version.
        """
        snapshot = self.store.latest()
        keys = Lookup.of(batch_df.select("file_name"))
        old_df = self._files(snapshot).withColumnRenamed("content", "old_content")
        joined_df = batch_df.join(
            keys.join(old_df, "file_name", "left_semi"), "file_name", "left"
        )
        outcomes_df, metrics = checkpoint_with_metrics(
            joined_df.withColumn("outcome", F.expr(UPSERT_OUTCOME_SQL)),
            n_changes=f"count_if({IS_CHANGE})",
        )
        if metrics["n_changes"]:
            _commit_changes(snapshot, outcomes_df.filter(IS_CHANGE))
        return outcomes_df.select("file_name", "outcome")

    def pair_changes(self, since: int) -> DataFrame:
        """Return ``n_before`` and ``n_after`` for pair counts changed after version ``since``.

        Deltas are aggregated only from layers that differ between the two snapshots. The changed
        pairs are then looked up in a single scan.
        """
        table_name = PAIR_COUNTS.name
        join_keys = PAIR_COUNTS.keys
        before = self.store.at(since)
        after = self.store.latest()

        def read_layer_diff(left: Snapshot, right: Snapshot) -> DataFrame:
            return left.read(
                table_name,
                sorted({*left.folders(table_name)} - {*right.folders(table_name)}),
            )

        deltas = Lookup.of(
            read_layer_diff(after, before)
            .unionByName(
                read_layer_diff(before, after).withColumn("n_ab", -F.col("n_ab"))
            )
            .groupBy(*join_keys)
            .agg(F.expr("sum(n_ab) AS gain"))
            .filter("gain != 0")
        )
        return (
            deltas.join(before.read(table_name), join_keys, "left_semi")
            .selectExpr(*join_keys, "n_ab", "0L AS gain")
            .union(deltas.table.selectExpr(*join_keys, "0L", "gain"))
            .groupBy(*join_keys)
            .agg(F.expr("sum(n_ab) AS n_before"), F.expr("sum(n_ab + gain) AS n_after"))
        )


class CombinedCorpus(Archive):
    """An archive backed by a base SequenceFile dataset, without stored counts.

    The base dataset is never rewritten. Upserted files are stored in a subfolder and merged on
    read, overriding base files with the same name.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/{DELIVERIES}")
        self.root = root

    def exists(self) -> bool:
        return is_corpus_folder(self.store.spark, self.root)

    def _files(self, snapshot: Snapshot) -> DataFrame:
        base_df = read_corpus(snapshot.spark, self.root)
        if snapshot.version == 0:
            return base_df
        upserts_df = FILES.read(snapshot)
        keys = Lookup.of(upserts_df.select("file_name"))
        return keys.join(base_df, "file_name", "left_anti").unionByName(upserts_df)


def deliver(
    spark: SparkSession, folder: str, target: str, unit: str | None = None
) -> None:
    """Upsert the top-level files in ``folder`` into the combined corpus or archive at ``target``.

    If the target is empty, create an archive, with counts per ``unit`` if specified. Raise an
    error if the target contains unrelated data or does not maintain counts for the given unit.
    """
    combined = CombinedCorpus(spark, target)
    archive = combined if combined.exists() else Archive(spark, target)
    stored_unit = archive.store.latest().notes.get("unit")
    if archive.exists() and unit not in (None, stored_unit):
        raise ValueError(
            f"{target} counts {f'per {stored_unit}' if stored_unit else 'nothing'}, not {unit}s"
        )
    # Checkpoint the batch because it is read more than once and small files are slow to open.
    batch_df = checkpoint(units.files_to_corpus(read_folder(spark, folder)))
    if archive.exists():
        archive.upsert(batch_df)
    else:
        archive.create(batch_df, unit)


def publish_dated_posts(corpus_df: DataFrame, root: str) -> DataFrame:
    """Write the dated posts partitioned by ``month``, replacing any previous version."""
    month = F.expr(f"coalesce(left(string(post_date), 7), '{UNDATED}')")
    # Rebalance to write few files per month while splitting skewed months across tasks.
    posts_df = (
        units.extract_dated_posts(corpus_df)
        .withColumn("month", month)
        .hint("rebalance", "month")
    )
    write = TableWrite(POSTS_TABLE, posts_df, replace=True, partition_by=("month",))
    return (
        VersionedStore(corpus_df.sparkSession, root)
        .latest()
        .commit(write)
        .read(POSTS_TABLE)
    )
