"""End-to-end batch job tests, including interruptions and reruns. All blog data is synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.building import TWO_BLOGS, make_corpus_df, make_points_df
from tests.comparing import assert_same_rows, read_sorted_lines, physical_plan, rows
from tests.odd_tables import MONDAY, make_blog_xml, write_tables
from wordkin.cli import main
from wordkin.jobs import similarity
from wordkin.jobs.actions import run_action
from wordkin.jobs.archive import Archive, CombinedCorpus, publish_dated_posts
from wordkin.jobs.kmeans import fit_with_checkpoints
from wordkin.operators.clustering.centers import Centers
from wordkin.operators.words import units
from wordkin.operators.words.counts import Counts
from wordkin.plans import catalog, clustering, inputs, runs, streams, vectors
from wordkin.runtime.paths import HadoopPath
from wordkin.sources import single_file
from wordkin.sources.result_files import DATASETS, WORD_COUNTS, ResultFolder
from wordkin.sources.sequence_file import read_corpus, write_corpus
from wordkin.sources.tables import read_table


def run_cli(spark, *args) -> int:
    return main([str(arg) for arg in args], spark)


def read_output_lines(output: Path) -> dict[str, list[str]]:
    return {
        dataset.name: read_sorted_lines(output / dataset.name) for dataset in DATASETS
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def stop_before_publishing(*_):
    raise InterruptedError("stopped")


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Path:
    """Return a directory with two blog ``files``, their ``corpus`` and post-level ``results``."""
    root = tmp_path_factory.mktemp("finished")
    (root / "files").mkdir()
    for name, content in TWO_BLOGS.items():
        (root / "files" / name).write_bytes(content.encode("latin-1"))
    assert run_cli(spark, "combine", root / "files", root / "corpus") == 0
    assert run_cli(spark, "sim", root / "corpus", root / "results", "post") == 0
    return root


def test_sim_writes_four_datasets(finished):
    lines = read_output_lines(finished / "results")
    assert lines["num.dat"] == ["4"]
    assert lines["single.dat"] == ["(fox,2)", "(hen,2)", "(owl,1)", "(red,2)"]
    assert lines["pairs.dat"][:3] == ["((fox,hen),1)", "((fox,red),2)", "((hen,fox),1)"]
    assert len(lines["pairs.dat"]) == len(lines["similarities.dat"]) == 8
    assert lines["similarities.dat"][1].startswith("((fox,red),1.66610225")


def test_single_file_output_matches_returned_scores(spark, finished, tmp_path):
    kwargs = {
        "target": str(finished / "corpus"),
        "output": str(tmp_path),
        "unit": "post",
    }
    report = run_action(spark, "sim", single_file=True, **kwargs)
    assert str(report) == f"sim wrote {tmp_path} from 4 units, 4 words and 8 pairs"
    assert read_output_lines(tmp_path) == read_output_lines(finished / "results")
    assert len(list(tmp_path.glob("*/part-*"))) == 4
    written_scores = similarity.read_scores(ResultFolder(spark, str(tmp_path)))
    assert_same_rows(written_scores, report.result.scores)


def test_single_file_output_is_written_in_parallel(spark, tmp_path, monkeypatch):
    original_write_text = DataFrameWriter.text
    n_tasks = []

    def write_text_spy(writer, path):
        n_tasks.append(writer._df.rdd.getNumPartitions())
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", write_text_spy)
    monkeypatch.setattr(single_file, "STRETCH_BYTES", 1000)
    word_counts = spark.range(3000, numPartitions=5).selectExpr(
        "concat('é', id) word", "id n_word"
    )
    folder = ResultFolder(spark, str(tmp_path))
    folder.write(WORD_COUNTS, word_counts, single_file=True)
    assert n_tasks == [5]
    assert len(list((tmp_path / WORD_COUNTS.name).glob("[!_.]*"))) == 1
    assert_same_rows(folder.read(WORD_COUNTS), word_counts)
    with pytest.raises(FileExistsError):
        folder.write(WORD_COUNTS, word_counts, single_file=True)


def test_invalid_runs_fail_without_writing_output(spark, finished, tmp_path, capsys):
    mtimes_before = get_file_mtimes(finished)
    assert (
        run_cli(spark, "sim", finished / "corpus", finished / "results", "sentence")
        == 1
    )
    assert "already holds results" in capsys.readouterr().out
    assert run_cli(spark, "combine", finished / "files", finished / "corpus") == 1
    assert get_file_mtimes(finished) == mtimes_before

    output = tmp_path / "output"
    write_corpus(
        make_corpus_df(spark, {"a": "<Blog></Blog>"}), str(tmp_path / "postless")
    )
    assert run_cli(spark, "sim", tmp_path / "postless", output, "post") == 1
    assert run_cli(spark, "sim", tmp_path / "nowhere", output, "post") == 1
    assert "is missing or unfinished" in capsys.readouterr().out
    kwargs = {"target": str(finished / "corpus"), "output": str(output)}
    assert not run_action(spark, "sim", unit="paragraph", **kwargs).succeeded
    assert not output.exists()
    with pytest.raises(ValueError, match="unknown action"):
        run_action(spark, "shuffle")


def simulate_interrupted_run(
    results_dir: Path, output: Path, partial_dataset: str, *missing_datasets: str
) -> None:
    """Simulate a run that was killed while committing ``partial_dataset``."""
    shutil.copytree(
        results_dir,
        output,
        ignore=shutil.ignore_patterns(partial_dataset, *missing_datasets),
    )
    lines = [f"{line}\n" for line in read_sorted_lines(results_dir / partial_dataset)]
    temp_task_dir = (
        output / partial_dataset / "_temporary" / "0" / "task_0_0000_m_000001"
    )
    temp_task_dir.mkdir(parents=True)
    (temp_task_dir / "part-00001").write_text("".join(lines[3:5]))
    (output / partial_dataset / "part-00000").write_text("".join(lines[:3]))


def test_resume_completes_scores_from_saved_counts(spark, finished, tmp_path):
    output = tmp_path / "output"
    simulate_interrupted_run(finished / "results", output, "similarities.dat")
    mtimes_before = get_file_mtimes(output)
    assert run_cli(spark, "resume", output) == 0
    assert read_output_lines(output) == read_output_lines(finished / "results")
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    assert similarity.resume(spark, str(output)) is None


def test_resume_requires_corpus_when_counts_are_incomplete(spark, finished, tmp_path):
    output = tmp_path / "output"
    simulate_interrupted_run(
        finished / "results", output, "pairs.dat", "similarities.dat"
    )
    assert run_cli(spark, "resume", output) == 1
    assert (
        run_cli(
            spark, "resume", output, "--target", finished / "corpus", "--unit", "post"
        )
        == 0
    )
    assert read_output_lines(output) == read_output_lines(finished / "results")


def test_resume_rejects_different_unit_or_corpus(spark, finished, tmp_path):
    output = tmp_path / "output"
    other_corpus = tmp_path / "other"
    simulate_interrupted_run(
        finished / "results", output, "pairs.dat", "similarities.dat"
    )
    write_corpus(
        make_corpus_df(spark, {"a": make_blog_xml("elk owl")}), str(other_corpus)
    )
    mtimes_before = get_file_mtimes(output)
    assert (
        run_cli(
            spark,
            "resume",
            output,
            "--target",
            finished / "corpus",
            "--unit",
            "sentence",
        )
        == 1
    )
    assert (
        run_cli(spark, "resume", output, "--target", other_corpus, "--unit", "post")
        == 1
    )
    assert get_file_mtimes(output) == mtimes_before


def test_resume_preserves_single_file_mode(spark, finished, tmp_path):
    complete_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    assert (
        run_cli(
            spark, "sim", finished / "corpus", complete_dir, "post", "--single-file"
        )
        == 0
    )
    shutil.copytree(
        complete_dir,
        interrupted_dir,
        ignore=shutil.ignore_patterns("*_SUCCESS*", "similarities.dat"),
    )
    assert (
        run_cli(spark, "resume", interrupted_dir, "--target", finished / "corpus") == 0
    )
    assert read_output_lines(interrupted_dir) == read_output_lines(complete_dir)
    assert len(list(interrupted_dir.glob("*/part-*"))) == 4


def test_merge_rejects_runs_with_different_units(spark, finished, tmp_path, caplog):
    assert (
        run_cli(spark, "sim", finished / "corpus", tmp_path / "sentences", "sentence")
        == 0
    )
    assert (
        run_cli(
            spark,
            "merge",
            finished / "results",
            tmp_path / "sentences",
            tmp_path / "both",
        )
        == 1
    )
    assert not (tmp_path / "both").exists()
    assert [
        r.levelname for r in caplog.records if "different units" in r.getMessage()
    ] == ["ERROR"]


def test_deliver_rejects_incompatible_target_or_unit(spark, finished, tmp_path):
    assert (
        run_cli(spark, "deliver", finished / "files", tmp_path, "--unit", "post") == 0
    )
    mtimes_before = get_file_mtimes(finished) | get_file_mtimes(tmp_path)
    assert run_cli(spark, "deliver", finished / "files", finished / "results") == 1
    assert (
        run_cli(
            spark, "deliver", finished / "files", finished / "results" / "pairs.dat"
        )
        == 1
    )
    assert (
        run_cli(
            spark, "deliver", finished / "files", finished / "corpus", "--unit", "post"
        )
        == 1
    )
    assert (
        run_cli(spark, "deliver", finished / "files", tmp_path, "--unit", "sentence")
        == 1
    )
    assert get_file_mtimes(finished) | get_file_mtimes(tmp_path) == mtimes_before


def test_deliver_upserts_into_combined_corpus_and_preserves_existing_files(
    spark, tmp_path, monkeypatch
):
    target = tmp_path / "corpus"
    write_corpus(make_corpus_df(spark, TWO_BLOGS), str(target))
    mtimes_before = get_file_mtimes(target)
    expected = dict(TWO_BLOGS)
    deliveries = {
        "two.xml": make_blog_xml("hen red"),
        "new.xml": make_blog_xml("elk"),
    }, {"new.xml": make_blog_xml("a", "b")}
    for number, files in enumerate(deliveries):
        delivery_dir = tmp_path / f"delivery{number}"
        delivery_dir.mkdir()
        for name, content in files.items():
            (delivery_dir / name).write_text(content)
        with monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "move_to", stop_before_publishing)
            assert run_cli(spark, "deliver", delivery_dir, target) == 1
        assert rows(CombinedCorpus(spark, str(target)).corpus()) == sorted(
            expected.items()
        )
        assert run_cli(spark, "deliver", delivery_dir, target) == 0
        expected |= files
    assert rows(CombinedCorpus(spark, str(target)).corpus()) == sorted(expected.items())
    assert (
        similarity.score(spark, str(target), str(tmp_path / "results"), "post").n_units
        == 5
    )

    mtimes_after = get_file_mtimes(target)
    assert run_cli(spark, "deliver", delivery_dir, target) == 0
    assert (
        get_file_mtimes(target) == mtimes_after
        and mtimes_before.items() < mtimes_after.items()
    )
    assert rows(read_corpus(spark, str(target))) == sorted(TWO_BLOGS.items())


def test_reported_totals_match_output_before_and_after_delivery(spark, tmp_path):
    files = [
        (name, MONDAY, content.encode("latin-1")) for name, content in TWO_BLOGS.items()
    ]
    data_dir = write_tables(
        tmp_path / "tables", blog_corpus=[("one.xml", "")], blog_files=files
    )
    totals = runs.deliver_then_similarity(spark, data_dir, str(tmp_path))
    assert rows(totals) == [("after", 8, 4, 4), ("before", None, None, None)]
    assert [len(lines) for lines in read_output_lines(tmp_path / "after").values()] == [
        1,
        4,
        4,
        4,
    ]
    assert not (tmp_path / "before").exists()


def test_streamed_corpus_scores_match_combined_corpus(spark, finished, tmp_path):
    files = [
        (name, MONDAY, content.encode("latin-1")) for name, content in TWO_BLOGS.items()
    ]
    data_dir = write_tables(tmp_path / "tables", blog_files=files)
    streams.stream_combine_files(spark, data_dir, str(tmp_path / "stream"))
    assert run_cli(spark, "sim", tmp_path / "stream", tmp_path / "results", "post") == 0
    assert read_output_lines(tmp_path / "results") == read_output_lines(
        finished / "results"
    )


def test_large_vocabulary_is_joined_once_for_all_datasets(
    spark, cramped_spark, odd_dir
):
    expected, actual = (
        similarity.Results.of_posts(inputs.read_posts(session, odd_dir), "sentence")
        for session in (spark, cramped_spark)
    )
    assert "Join" not in physical_plan(actual.scores)
    assert_same_rows(actual.scores, expected.scores)


def test_merged_runs_match_single_run(spark, finished, tmp_path):
    for name, content in TWO_BLOGS.items():
        posts = units.extract_posts(make_corpus_df(spark, {name: content}))
        similarity.save_counts(posts, "post", str(tmp_path / name))
    assert (
        run_cli(
            spark,
            "merge",
            *(tmp_path / name for name in TWO_BLOGS),
            tmp_path / "merged",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "merged") == read_output_lines(
        finished / "results"
    )


INCOMING_FILES = {
    "one.xml": TWO_BLOGS["one.xml"],
    "two.xml": make_blog_xml("hen red"),
    "three.xml": make_blog_xml("elk"),
}


def assert_archive_matches(archive: Archive, files: dict[str, str]) -> None:
    posts = units.extract_posts(make_corpus_df(archive.store.spark, files))
    expected = Counts.of(units.word_sets(posts))
    assert rows(archive.corpus()) == sorted(files.items())
    assert archive.counts().n_units == expected.n_units
    assert_same_rows(archive.counts().words, expected.words)
    assert_same_rows(archive.counts().pairs, expected.pairs)


def test_archive_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "archive")
    incoming_df = make_corpus_df(spark, INCOMING_FILES)
    Archive(spark, root).create(make_corpus_df(spark, TWO_BLOGS), "post")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", stop_before_publishing)
        Archive(spark, root).upsert(incoming_df)
    archive = Archive(spark, root)
    assert_archive_matches(archive, TWO_BLOGS)

    outcomes = dict(archive.upsert(incoming_df).collect())
    assert outcomes == {
        "one.xml": "unchanged",
        "two.xml": "updated",
        "three.xml": "inserted",
    }
    assert_archive_matches(archive, INCOMING_FILES)
    changes = archive.pair_changes(since=1)
    plan = physical_plan(changes)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan.split("FileScan")[0].split("Join")[1]
    assert rows(changes) == [("hen", "owl", 1, 0), ("hen", "red", 1, 2)]

    assert {row.outcome for row in archive.upsert(incoming_df).collect()} == {
        "unchanged"
    }
    assert archive.store.latest().version == 2
    with pytest.raises(FileExistsError):
        archive.create(incoming_df)


def test_incremental_archive_scores_match_combined_corpus(spark, finished, tmp_path):
    (tmp_path / "draft").mkdir()
    (tmp_path / "draft" / "two.xml").write_text(make_blog_xml("soon replaced"))
    for delivery_dir in (tmp_path / "draft", finished / "files"):
        assert run_cli(spark, "deliver", delivery_dir, tmp_path / "archive") == 0
    assert (
        run_cli(spark, "sim", tmp_path / "archive", tmp_path / "results", "post") == 0
    )
    assert read_output_lines(tmp_path / "results") == read_output_lines(
        finished / "results"
    )


def test_corpus_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        runs.corpus_upsert(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first.drop("outcome"), second.drop("outcome"))
    assert {row.outcome for row in second.collect()} == {"kept", "unchanged"}


def test_republishing_overwrites_existing_posts(spark, tmp_path):
    for _ in range(2):
        posts = publish_dated_posts(make_corpus_df(spark, TWO_BLOGS), str(tmp_path))
    assert rows(posts.groupBy("month").count()) == [("2020-05", 1), ("undated", 3)]
    partition_dirs = {Path(file).parent.name for file in posts.inputFiles()}
    assert partition_dirs == {"month=2020-05", "month=undated"}


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path, monkeypatch):
    points = make_points_df(spark, [[0], [2], [3], [10]])
    initial_centers = Centers.numbered([[0], [2]])
    fit_with_checkpoints(points, initial_centers, 1, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", stop_before_publishing)
        fit_with_checkpoints(
            make_points_df(spark, [[99]]), initial_centers, 3, str(tmp_path)
        )

    assert rows(fit_with_checkpoints(points, initial_centers, 3, str(tmp_path))) == [
        *[(1, 0, [0.0], 1), (1, 1, [5.0], 3)],
        *[(2, 0, [1.0], 2), (2, 1, [6.5], 2)],
        *[(3, 0, [5 / 3], 3), (3, 1, [10.0], 1)],
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="other start centers"):
        fit_with_checkpoints(points, Centers.numbered([[1], [2]]), 4, str(tmp_path))


@pytest.mark.parametrize("method", [["--iterations", 3], []])
def test_both_kmeans_methods_find_well_separated_clusters(spark, tmp_path, method):
    points = make_points_df(
        spark, [[1, 1], [1, 3], [4, 2], [20, 10], [20, 14], [23, 12], [np.nan, 0]]
    )
    points.toDF("point_id", "features").write.parquet(str(tmp_path / "points"))
    options = ["-k", 2, "--dimensions", 2, *method]
    assert run_cli(spark, "kmeans", tmp_path / "points", tmp_path, *options) == 0
    centers, labels, quarantine = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("centers", "labels", "quarantine")
    )
    np.testing.assert_allclose(
        sorted(row.center for row in centers.collect()), [[2, 2], [21, 12]]
    )
    assert sum(row.sq_dist for row in labels.collect()) == pytest.approx(22)
    assert rows(quarantine.select("point_id", "status")) == [(6, "not_finite")]


@pytest.mark.parametrize("method", [["--iterations", 3], []])
@pytest.mark.parametrize(("k", "costs"), [(1, [9, 9, 36]), (2, [0, 0, 0])])
def test_kmeans_labels_vectors_without_ids(spark, tmp_path, method, k, costs):
    features_df = make_points_df(spark, [[1], [1], [10]]).selectExpr(
        "vector AS features"
    )
    features_df.write.parquet(str(tmp_path / "in"))
    assert (
        run_cli(
            spark,
            "kmeans",
            tmp_path / "in",
            tmp_path,
            "-k",
            k,
            "--dimensions",
            1,
            *method,
        )
        == 0
    )
    labels = spark.read.parquet(str(tmp_path / "labels")).select("features", "sq_dist")
    assert rows(labels) == list(zip([[1], [1], [10]], costs))


@pytest.mark.parametrize(("k", "dimensions"), [(0, 12), (2, 3)])
def test_kmeans_fails_without_centers(spark, odd_dir, tmp_path, k, dimensions):
    options = ["-k", k, "--dimensions", dimensions, "--iterations", 1]
    assert (
        run_cli(
            spark, "kmeans", f"{odd_dir}/feature_points.parquet", tmp_path, *options
        )
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_every_row_is_stored_as_vector_or_quarantined(spark, odd_dir, tmp_path):
    assert run_cli(spark, "query", "vector_table", odd_dir, tmp_path) == 0
    valid_ids, quarantined_ids, result_ids = (
        spark.read.parquet(str(tmp_path / name)).select("point_id")
        for name in ("vectors", "quarantine", "result")
    )
    input_ids = read_table(spark, odd_dir, "plane_points").select("point_id")
    assert rows(valid_ids.union(quarantined_ids)) == rows(input_ids)
    assert (quarantined_ids.count(), result_ids.count()) == (4, 2 * valid_ids.count())


def test_audit_counts_match_quarantine_table(spark, odd_dir, tmp_path):
    audit = vectors.audit_vectors(spark, odd_dir, str(tmp_path)).filter(
        "status != 'valid'"
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).groupBy(
        "source_id", "status"
    )
    assert rows(quarantine.count()) == rows(audit.drop("first_point_id"))


def test_kmeans_fits_write_final_centers(spark, odd_dir, tmp_path):
    trials = clustering.kmeans_best_of_trials(spark, odd_dir, str(tmp_path / "trials"))
    center_counts = (
        spark.read.parquet(str(tmp_path / "trials" / "centers"))
        .groupBy("trial_id")
        .count()
    )
    assert rows(center_counts) == rows(trials.filter("is_best").select("trial_id", "k"))

    clustering.kmeans_until_converged(spark, odd_dir, str(tmp_path / "converged"))
    assert spark.read.parquet(str(tmp_path / "converged" / "centers")).count() == 5


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.all_queries())
    assert all(line.endswith(".") for line in lines)
