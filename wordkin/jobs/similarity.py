"""Word similarity pipeline that turns a folder of blog files into four result datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.jobs.archive import Archive, CombinedCorpus
from wordkin.operators.words import units
from wordkin.operators.words.counts import Counts
from wordkin.operators.words.index import WordIndex
from wordkin.operators.words.pairing import symmetrize_word_pairs
from wordkin.operators.words.scoring import similarities
from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.scratch import checkpoint_with_metrics
from wordkin.runtime.threads import map_concurrently
from wordkin.sources.folder import read_folder
from wordkin.sources.result_files import (
    COUNT_DATASETS,
    DATASETS,
    PAIRS,
    SCORES,
    TOTAL_COUNT,
    WORD_COUNTS,
    Dataset,
    RunMetadata,
    ResultFolder,
)
from wordkin.sources.sequence_file import write_corpus
from wordkin.streaming.posts import CorpusStream


class EmptyCorpusError(ValueError):
    """Raised when a corpus contains no posts to score."""


@dataclass(frozen=True)
class Results:
    """The total unit count, word counts, and pair counts with the marginals needed for scoring.

    Pairs are joined with word counts once and checkpointed for reuse across output datasets.
    ``n_pairs`` counts both orderings of each pair.
    """

    n_units: int
    words: DataFrame
    marginals: DataFrame
    n_pairs: int

    @classmethod
    def _saving(
        cls, n_units: int, words_df: DataFrame, marginals_df: DataFrame
    ) -> Results:
        columns = "word_a", "word_b", "n_a", "n_b", "n_ab"
        pairs_df, metrics = checkpoint_with_metrics(
            marginals_df.select(*columns), n_pairs="2 * count(*)"
        )
        return cls(
            n_units,
            words_df,
            pairs_df.withColumn("n_units", F.expr(f"{n_units}L")),
            **metrics,
        )

    @classmethod
    def of_posts(cls, posts_df: DataFrame, unit: str) -> Results:
        index = WordIndex.of(units.word_sets(units.split_units(posts_df, unit)))
        return cls._saving(
            index.units.n_units, index.vocabulary.table, index.marginals()
        )

    @classmethod
    def of_counts(cls, counts: Counts) -> Results:
        return cls._saving(counts.n_units, counts.words, counts.marginals())

    @cached_property
    def n_words(self) -> int:
        return self.words.count()

    @property
    def scores(self) -> DataFrame:
        """The combined columns of both pair datasets: ``(word_a, word_b, n_ab, similarity)``."""
        return similarities(self.marginals)

    def rows(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's typed rows before they are serialized to text."""
        if dataset == TOTAL_COUNT:
            return self.words.sparkSession.sql(f"SELECT {self.n_units}L AS n_units")
        if dataset == WORD_COUNTS:
            return self.words
        return (
            self.scores if dataset == SCORES else symmetrize_word_pairs(self.marginals)
        )

    def write_counts(self, folder: ResultFolder, single_file: bool = False) -> None:
        def write_dataset(dataset: Dataset) -> None:
            folder.write(dataset, self.rows(dataset), single_file)

        map_concurrently(folder.spark, write_dataset, COUNT_DATASETS)

    def write(self, folder: ResultFolder, single_file: bool = False) -> None:
        """Write all four datasets, counts first so that an interrupted run can be resumed."""
        self.write_counts(folder, single_file)
        folder.write(SCORES, self.scores, single_file)


def _require_unused_folder(spark: SparkSession, output: str) -> ResultFolder:
    folder = ResultFolder(spark, output)
    if any(map(folder.is_started, DATASETS)):
        raise FileExistsError(f"{output} already holds results")
    return folder


def read_posts(spark: SparkSession, target: str) -> DataFrame:
    """Read posts from a SequenceFile corpus, an archive or a streamed corpus."""
    archive = Archive(spark, target)
    stream = CorpusStream(spark, target)
    if archive.exists():
        return units.extract_and_repartition_posts(archive.corpus())
    if stream.exists():
        return units.extract_and_repartition_posts(stream.table())
    return units.extract_and_repartition_posts(CombinedCorpus(spark, target).corpus())


def _describe_corpus(spark: SparkSession, target: str) -> str:
    """Fingerprint a corpus by path and size. Every committed upsert changes the size."""
    location = HadoopPath(spark, target)
    return f"{location} with {location.size()} bytes"


def read_counts(folder: ResultFolder) -> Counts:
    """Read a run's saved counts. A malformed line fails the Spark job that reads it."""
    pairs_df = folder.read(PAIRS).filter("word_a < word_b")
    return Counts(folder.read_total(), folder.read(WORD_COUNTS), pairs_df)


def read_scores(folder: ResultFolder) -> DataFrame:
    """Read ``(word_a, word_b, n_ab, similarity)`` from a completed run's output."""
    return folder.read(PAIRS).join(folder.read(SCORES), ["word_a", "word_b"])


def combine(spark: SparkSession, folder: str, target: str) -> None:
    """Compact the top-level files in ``folder`` into a combined corpus at ``target``."""
    write_corpus(units.files_to_corpus(read_folder(spark, folder)), target)


def score(
    spark: SparkSession,
    target: str,
    output: str,
    unit: str,
    single_file: bool = False,
    allow_empty: bool = False,
) -> Results:
    """Count and score the combined corpus at ``target``, and write the datasets under ``output``.

    Raise an error before writing anything if the unit is unknown, the output already contains
    results, or the corpus has no posts (unless ``allow_empty`` is set).
    """
    units.check_unit(unit)
    folder = _require_unused_folder(spark, output)
    posts_df = read_posts(spark, target)
    metadata = RunMetadata(unit, _describe_corpus(spark, target), single_file)
    results = Results.of_posts(posts_df, unit)
    if not allow_empty and results.n_units == 0 and posts_df.isEmpty():
        raise EmptyCorpusError(f"{target} holds no posts")
    folder.begin(metadata)
    results.write(folder, single_file)
    return results


def save_counts(posts_df: DataFrame, unit: str, output: str) -> Results:
    """Write the three count datasets only, for :func:`resume` or :func:`merge` to score later."""
    folder = _require_unused_folder(posts_df.sparkSession, output)
    results = Results.of_posts(posts_df, unit)
    folder.begin(RunMetadata(unit))
    results.write_counts(folder)
    return results


def resume(
    spark: SparkSession, output: str, target: str | None = None, unit: str | None = None
) -> Results | None:
    """Resume an interrupted run with its original settings; return None if already complete.

    Completed datasets are left unchanged. The corpus at ``target`` is needed only if the run
    stopped before saving its counts. A mismatched unit or corpus, or a modified corpus, raises.
    """
    folder = ResultFolder(spark, output)
    metadata = folder.origin()
    metadata.check(unit=unit)
    unit = unit or metadata.unit
    unfinished = [dataset for dataset in DATASETS if not folder.is_finished(dataset)]
    if not unfinished:
        return None
    if unfinished == [SCORES]:
        results = Results.of_counts(read_counts(folder))
    elif target is None or unit is None:
        raise ValueError(
            f"{output} holds no finished counts; name the corpus and the unit"
        )
    else:
        metadata.check(corpus=_describe_corpus(spark, target))
        results = Results.of_posts(read_posts(spark, target), unit)
    for dataset in unfinished:
        folder.complete(dataset, results.rows(dataset), metadata.single_file)
    return results


def merge(spark: SparkSession, runs: Sequence[str], output: str) -> Results:
    """Sum the saved counts of runs over disjoint sets of posts and write the merged datasets.

    All runs must use the same unit.
    """
    folder = _require_unused_folder(spark, output)
    run_folders = [ResultFolder(spark, run) for run in runs]
    known_units = sorted(
        {run_folder.origin().unit for run_folder in run_folders} - {None}
    )
    if len(known_units) > 1:
        raise ValueError(f"the runs have different units: {', '.join(known_units)}")
    results = Results.of_counts(
        Counts.sum([read_counts(run_folder) for run_folder in run_folders])
    )
    folder.begin(RunMetadata(*known_units))
    results.write(folder)
    return results
