"""End-to-end pipelines that combine, score, merge and update stored data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wordkin.jobs import similarity
from wordkin.jobs.actions import run_action
from wordkin.jobs.archive import Archive, publish_dated_posts
from wordkin.jobs.similarity import EmptyCorpusError, Results
from wordkin.operators.lookup import Lookup
from wordkin.operators.words.units import POST, SENTENCE
from wordkin.plans import inputs, sql
from wordkin.runtime.scratch import create_scratch_folder
from wordkin.runtime.threads import map_concurrently
from wordkin.sources.folder import write_folder
from wordkin.sources.result_files import DATASETS, ResultFolder
from wordkin.sources.sequence_file import read_corpus, write_corpus
from wordkin.sources.tables import create_local_dataframe


def _unpack_delivery(spark: SparkSession, data_dir: str, output: str) -> str:
    """Write the delivery as a folder of files, and return its path."""
    folder = f"{output}/files"
    write_folder(inputs.read_repartitioned_table(spark, data_dir, "blog_files"), folder)
    return folder


def _combine_delivery(spark: SparkSession, data_dir: str, output: str) -> str:
    """Unpack the delivery, compact its files into a corpus, and return the corpus path."""
    folder = _unpack_delivery(spark, data_dir, output)
    target = f"{output}/corpus"
    run_action(spark, "combine", folder=folder, target=target).or_raise()
    return target


def combine_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the delivery's small files into one SequenceFile and read it back."""
    output = output or create_scratch_folder(spark, "combine")
    return read_corpus(spark, _combine_delivery(spark, data_dir, output))


COMBINE_FILES_SQL = f"SELECT file_name, content FROM {sql.DELIVERY}"


def _score_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str,
    unit: str,
    single_file: bool = False,
) -> Results:
    target = f"{output}/corpus"
    write_corpus(inputs.corpus(spark, data_dir), target)
    options = {"unit": unit, "single_file": single_file, "allow_empty": True}
    return run_action(spark, "sim", target=target, output=output, **options).or_raise()


def similarity_by_post(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all word pairs that co-occur in a post and write the four result datasets."""
    return _score_corpus(
        spark, data_dir, output or create_scratch_folder(spark, "sim"), POST
    ).scores


SIMILARITY_BY_POST_SQL = sql.similarities_sql(sql.POSTS)


def similarity_by_sentence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all word pairs that co-occur in a sentence and write the four result datasets."""
    return _score_corpus(
        spark, data_dir, output or create_scratch_folder(spark, "sim"), SENTENCE
    ).scores


SIMILARITY_BY_SENTENCE_SQL = sql.similarities_sql(sql.SENTENCES)


def similarity_single_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sentence-level dataset as one file for external consumers and return the rows."""
    output = output or create_scratch_folder(spark, "sim")
    _score_corpus(spark, data_dir, output, SENTENCE, single_file=True)
    return reduce(
        DataFrame.union, map(ResultFolder(spark, output).read_items, DATASETS)
    )


SIMILARITY_SINGLE_FILES_SQL = f"""
    WITH scores AS MATERIALIZED ({SIMILARITY_BY_SENTENCE_SQL})
    SELECT 'num.dat' AS dataset, '' AS item, count(*)::DOUBLE AS value FROM {sql.SENTENCES}
    UNION ALL SELECT 'single.dat', word, count(*)
              FROM (SELECT unnest(words) AS word FROM {sql.SENTENCE_SETS}) GROUP BY word
    UNION ALL SELECT 'pairs.dat', word_a || ',' || word_b, n_ab FROM scores
    UNION ALL SELECT 'similarities.dat', word_a || ',' || word_b, similarity FROM scores
"""


def combine_then_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    units: tuple[str, ...] = (POST, SENTENCE, "paragraph"),
) -> DataFrame:
    """Combine and score the raw files, returning the status and output counts per requested unit.

    A failed run, such as the one for the unsupported unit ``paragraph``, does not affect the rest.
    """
    output = output or create_scratch_folder(spark, "combine-and-sim")
    target = _combine_delivery(spark, data_dir, output)

    def score_by_unit(unit: str) -> tuple:
        report = run_action(
            spark, "sim", target=target, output=f"{output}/{unit}", unit=unit
        )
        sizes = ResultFolder(spark, report.location).sizes() if report.succeeded else {}
        return unit, report.succeeded, *map(sizes.get, DATASETS)

    count_fields = "n_units bigint, n_words bigint, n_pairs bigint, n_scores bigint"
    schema = f"unit string, succeeded boolean, {count_fields}"
    return create_local_dataframe(
        spark, map_concurrently(spark, score_by_unit, units), schema
    )


COMBINE_THEN_SIMILARITY_SQL = f"""
    WITH units AS MATERIALIZED (
        SELECT unit, words FROM {sql.unit_sets_sql(sql.posts_sql(sql.DELIVERY))}),
    singles AS (SELECT DISTINCT unit, unnest(words) FROM units),
    pairs AS (SELECT DISTINCT * FROM {sql.pair_occurrences_sql("units")}),
    runs AS (
        SELECT unit, unit != 'paragraph' AND EXISTS (FROM units) AS succeeded
        FROM (VALUES ('post'), ('sentence'), ('paragraph')) kinds(unit)),
    figures AS (
        SELECT unit, (SELECT count(*) FROM units WHERE unit = runs.unit) AS n_units,
               (SELECT count(*) FROM singles WHERE unit = runs.unit) AS n_words,
               (SELECT count(*) FROM pairs WHERE unit = runs.unit) AS n_pairs
        FROM runs WHERE succeeded)
    SELECT *, n_pairs AS n_scores FROM runs LEFT JOIN figures USING (unit)
"""


def saved_results_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save counts for the corpus and the feed in separate runs, then merge and score them."""
    output = output or create_scratch_folder(spark, "merge")
    posts_by_path = {
        f"{output}/corpus": inputs.read_posts(spark, data_dir),
        f"{output}/feed": inputs.read_feed_posts(spark, data_dir),
    }
    map_concurrently(
        spark,
        lambda path: similarity.save_counts(posts_by_path[path], SENTENCE, path),
        list(posts_by_path),
    )
    return (
        run_action(spark, "merge", runs=list(posts_by_path), output=f"{output}/merged")
        .or_raise()
        .scores
    )


SAVED_RESULTS_MERGE_SQL = sql.similarities_sql(
    sql.sentences_sql(
        f"(SELECT text FROM {sql.POSTS} UNION ALL SELECT text FROM {sql.FEED})"
    )
)


def corpus_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a delivery into the stored corpus and return the corpus with each file's outcome.

    The upsert is atomic and idempotent: rerunning it on the same ``output`` changes nothing.
    """
    archive = Archive(spark, output or create_scratch_folder(spark, "archive"))
    if not archive.exists():
        archive.create(inputs.corpus(spark, data_dir))
    outcomes = Lookup.of(archive.upsert(inputs.read_delivery(spark, data_dir)))
    return outcomes.join(archive.corpus(), "file_name", "left").fillna(
        {"outcome": "kept"}
    )


CORPUS_UPSERT_SQL = f"""
    SELECT file_name, coalesce(d.content, s.content) AS content,
           CASE WHEN d.content IS NULL THEN 'kept' WHEN s.content IS NULL THEN 'inserted'
                WHEN d.content = s.content THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM blog_corpus s FULL JOIN {sql.DELIVERY} d USING (file_name)
"""


def pair_counts_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored sentence-level pair counts from a delivery.

    Return only the counts that changed. Rerunning on the same ``output`` reports no changes.
    """
    archive = Archive(spark, output or create_scratch_folder(spark, "archive"))
    if not archive.exists():
        archive.create(
            inputs.read_repartitioned_table(spark, data_dir, "blog_corpus"), SENTENCE
        )
    previous_version = archive.store.latest().version
    archive.upsert(inputs.read_delivery(spark, data_dir))
    return archive.pair_changes(since=previous_version)


_MERGED_SETS = sql.word_sets_sql(
    sql.sentences_sql(sql.posts_sql(f"({CORPUS_UPSERT_SQL})"))
)
PAIR_COUNTS_UPDATE_SQL = f"""
    SELECT word_a, word_b, coalesce(x.n_ab, 0) AS n_before, coalesce(y.n_ab, 0) AS n_after
    FROM {sql.SENTENCE_MARGINALS} x
    FULL JOIN {sql.marginals_sql(_MERGED_SETS)} y USING (word_a, word_b)
    WHERE word_a < word_b AND n_before != n_after
"""


def deliver_then_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a combined corpus by sentence before and after a delivery and return each run's totals.

    A run that finds no posts writes nothing and has null totals. Any other failure is raised.
    """
    output = output or create_scratch_folder(spark, "deliver-and-sim")
    folder = _unpack_delivery(spark, data_dir, output)
    target = f"{output}/corpus"
    write_corpus(inputs.corpus(spark, data_dir), target)

    def score_stage(stage: str) -> tuple:
        report = run_action(
            spark, "sim", target=target, output=f"{output}/{stage}", unit=SENTENCE
        )
        if isinstance(report.error, EmptyCorpusError):
            return stage, None, None, None
        results = report.or_raise()
        return stage, results.n_units, results.n_words, results.n_pairs

    totals_before = score_stage("before")
    run_action(spark, "deliver", folder=folder, target=target).or_raise()
    schema = "stage string, n_units bigint, n_words bigint, n_pairs bigint"
    return create_local_dataframe(spark, [totals_before, score_stage("after")], schema)


DELIVER_THEN_SIMILARITY_SQL = f"""
    WITH posts AS MATERIALIZED (
        SELECT 'before' AS stage, text FROM {sql.POSTS}
        UNION ALL SELECT 'after', text FROM {sql.posts_sql(f"({CORPUS_UPSERT_SQL})")}),
    units AS MATERIALIZED (SELECT stage, words FROM {sql.word_sets_sql(sql.sentences_sql("posts"))}),
    singles AS (SELECT DISTINCT stage, unnest(words) FROM units),
    pairs AS (SELECT DISTINCT * FROM {sql.pair_occurrences_sql("units")}),
    figures AS (
        SELECT stage, (SELECT count(*) FROM units WHERE stage = runs.stage) AS n_units,
               (SELECT count(*) FROM singles WHERE stage = runs.stage) AS n_words,
               (SELECT count(*) FROM pairs WHERE stage = runs.stage) AS n_pairs
        FROM (SELECT DISTINCT stage FROM posts) runs)
    SELECT * FROM (VALUES ('before'), ('after')) stages(stage) LEFT JOIN figures USING (stage)
"""


def dated_posts_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish dated posts with blogger attributes by month, for scoring by period or group."""
    corpus = inputs.read_repartitioned_table(spark, data_dir, "blog_corpus")
    return publish_dated_posts(
        corpus, output or create_scratch_folder(spark, "posts")
    ).drop("month")


DATED_POSTS_TABLE_SQL = f"SELECT * FROM {sql.DATED_POSTS}"
