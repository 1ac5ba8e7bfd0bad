"""Lossless round-trip tests for every format. All file contents, valid or not, are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from tests.building import make_corpus_df
from tests.comparing import assert_same_rows, read_sorted_lines, rows
from wordkin.jobs.tables import UpsertTable, AdditiveTable, append
from wordkin.runtime import scratch
from wordkin.runtime.paths import HadoopPath
from wordkin.sources import sequence_file
from wordkin.sources.folder import FILES_SCHEMA, list_remote, read_folder, write_folder
from wordkin.sources.result_files import (
    PAIRS,
    SCORES,
    TOTAL_COUNT,
    WORD_COUNTS,
    ResultFolder,
)
from wordkin.sources.sequence_file import read_corpus, write_corpus
from wordkin.sources.tables import create_local_dataframe
from wordkin.sources.versioned import VersionedStore, TableWrite

TOP_LEVEL_FILES = {
    "a.xml": b"caf\xe9\r\n",
    "s p%20+.XML": b"x",
    "_underscore": b"u",
    ".hidden": b"h",
    ".a.xml.crc": b"not a checksum",
    "empty": b"",
    "junk.gz": bytes(range(256)),
}


def test_read_folder_returns_all_top_level_files_and_skips_subfolders(spark, tmp_path):
    files = {**TOP_LEVEL_FILES, "sub/a.xml": b"nested", "k=1/x": b"nested"}
    files_df = create_local_dataframe(spark, files.items(), FILES_SCHEMA)
    assert write_folder(files_df, str(tmp_path)) == len(files)
    assert {name: (tmp_path / name).read_bytes() for name in files} == files
    assert dict(read_folder(spark, str(tmp_path)).collect()) == TOP_LEVEL_FILES


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wordkin.sources.folder.NAMES_PER_PAGE", 2)
    (tmp_path / "sub").mkdir()
    for size, name in enumerate([".hidden", "_underscore", "a b"]):
        (tmp_path / name).write_bytes(bytes(size))
    listing_df = list_remote(spark, str(tmp_path))
    assert rows(listing_df) == [(".hidden", 0), ("_underscore", 1), ("a b", 2)]
    assert len(listing_df.inputFiles()) == 2
    assert rows(list_remote(spark, str(tmp_path / "missing"))) == []


def test_read_folder_returns_no_rows_for_missing_folder(spark, tmp_path):
    assert rows(read_folder(spark, str(tmp_path / "missing"))) == []


def test_write_folder_rejects_path_traversal_and_overwrites(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of the folder"):
        write_folder(
            create_local_dataframe(spark, [("../x", b"")], FILES_SCHEMA),
            str(tmp_path / "inner"),
        )
    (tmp_path / "x").write_text("mine")
    with pytest.raises(FileExistsError):
        write_folder(
            create_local_dataframe(spark, [("x", b"")], FILES_SCHEMA), str(tmp_path)
        )


@pytest.mark.parametrize(
    "files", [{}, {"a": "", "\xe9": "\x00\xff\r\n\U0001f426", "b": 10**5 * "x"}]
)
def test_corpus_round_trips_through_sequence_file(spark, tmp_path, files):
    path = tmp_path / "corpus"
    write_corpus(make_corpus_df(spark, files), str(path))
    assert dict(read_corpus(spark, str(path)).collect()) == files
    for part_file in path.glob("part-*"):
        assert part_file.read_bytes().startswith(
            b"SEQ\x06" + 2 * b"\x19org.apache.hadoop.io.Text"
        )
    with pytest.raises(FileExistsError):
        write_corpus(make_corpus_df(spark, files), str(path))


def test_records_are_converted_without_python_workers(spark, tmp_path):
    corpus_df = make_corpus_df(spark, {"a": "b"})
    write_corpus(corpus_df, str(tmp_path / "corpus"))
    write_rdd = sequence_file._to_records(corpus_df)._pickled()._jrdd
    read_rdd = (
        read_corpus(spark, str(tmp_path / "corpus"))._jdf.queryExecution().toRdd()
    )
    assert not [
        rdd for rdd in (write_rdd, read_rdd) if "PythonRDD[" in rdd.toDebugString()
    ]


def test_read_corpus_rejects_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_corpus(spark, str(tmp_path))
    (tmp_path / "_SUCCESS").touch()
    assert rows(read_corpus(spark, str(tmp_path))) == []


def test_scores_round_trip_through_text_without_precision_loss(spark, tmp_path):
    scores = [("007", "1e5", 1e-4), ("NaN", "null", math.nan), ("a", "b", -1 / 3)]
    scores_df = create_local_dataframe(
        spark, scores, "word_a string, word_b string, similarity double"
    )
    folder = ResultFolder(spark, str(tmp_path))
    folder.write(SCORES, scores_df)
    expected = ["((007,1e5),1.0E-4)", "((NaN,null),NaN)", "((a,b),-0.3333333333333333)"]
    assert read_sorted_lines(tmp_path / SCORES.name) == expected
    assert repr(rows(folder.read(SCORES))) == repr(scores)


def write_completed_dataset(folder: Path, text: str) -> None:
    folder.mkdir()
    (folder / "part-00000").write_text(text)
    (folder / "_SUCCESS").touch()


@pytest.mark.parametrize(
    ("dataset", "line"),
    [
        (WORD_COUNTS, "(a,1"),
        (WORD_COUNTS, "(a, 1)"),
        (WORD_COUNTS, ""),
        (PAIRS, "((a,b),1.5)"),
        (PAIRS, "(a,b,1)"),
    ],
)
def test_malformed_line_raises_even_on_count(spark, tmp_path, dataset, line):
    write_completed_dataset(tmp_path / dataset.name, f"{line}\n")
    with pytest.raises(Exception, match=f"malformed line in {dataset.name}"):
        ResultFolder(spark, str(tmp_path)).read(dataset).count()


def test_read_total_requires_exactly_one_line(spark, tmp_path):
    write_completed_dataset(tmp_path / TOTAL_COUNT.name, "1\n2\n")
    with pytest.raises(ValueError, match="exactly one line"):
        ResultFolder(spark, str(tmp_path)).read_total()


def test_failed_commit_leaves_latest_snapshot_unchanged(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first_snapshot = store.latest().commit(TableWrite("t", spark.range(2)), note="kept")
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        first_snapshot.commit(
            TableWrite("t", spark.range(5), replace=True),
            TableWrite("u", failing_df),
            note="lost",
        )

    latest_snapshot = VersionedStore(spark, str(tmp_path)).latest()
    assert (latest_snapshot.version, latest_snapshot.notes) == (1, {"note": "kept"})
    assert rows(latest_snapshot.read("t")) == [(0,), (1,)]
    assert any("/t-2-" in folder for folder in store.unused_folders())
    assert not any("/t-1-" in folder for folder in store.unused_folders())


def test_stale_snapshot_cannot_commit(spark, tmp_path):
    empty_snapshot = VersionedStore(spark, str(tmp_path)).latest()
    empty_snapshot.commit(winner=1)
    with pytest.raises(FileExistsError):
        empty_snapshot.commit(winner=2)


@pytest.mark.parametrize("max_layers", [1, 2, 9])
def test_compaction_preserves_layered_table_contents(spark, tmp_path, max_layers):
    additive_table = AdditiveTable("s", ("key",), "n", max_layers)
    upsert_table = UpsertTable("k", "key", max_layers)
    snapshot = VersionedStore(spark, str(tmp_path)).latest()
    for updates in ({"a": 1, "b": 2, "c": 3}, {"a": 5, "d": 1}, {"a": 1, "b": -2}):
        updates_df = create_local_dataframe(
            spark, updates.items(), "key string, n bigint"
        )
        snapshot = snapshot.commit(
            additive_table.add(snapshot, updates_df),
            upsert_table.put(snapshot, updates_df),
        )
        assert len(snapshot.folders("s")) == len(snapshot.folders("k")) <= max_layers
    assert rows(additive_table.read(snapshot)) == [("a", 7), ("c", 3), ("d", 1)]
    assert rows(upsert_table.read(snapshot)) == [
        ("a", 1),
        ("b", -2),
        ("c", 3),
        ("d", 1),
    ]


def test_small_updates_do_not_rewrite_large_base_or_other_partitions(spark, tmp_path):
    table = AdditiveTable("sums", ("day", "key"), "n", partition="day")
    base_df = spark.range(200_000).selectExpr(
        "id % 2 AS day", "xxhash64(id) AS key", "1L AS n"
    )
    empty_snapshot = VersionedStore(spark, str(tmp_path)).latest()
    snapshot = first_snapshot = empty_snapshot.commit(
        table.add(empty_snapshot, base_df), append(empty_snapshot, "log", base_df)
    )
    updates_df = create_local_dataframe(
        spark, [(1, 0, 1)], "day bigint, key bigint, n bigint"
    )
    for _ in range(40):
        snapshot = snapshot.commit(
            table.add(snapshot, updates_df), append(snapshot, "log", updates_df)
        )
    for name in ("sums", "log"):
        assert set(first_snapshot.folders(name)) < set(snapshot.folders(name))
        assert len(snapshot.folders(name)) <= table.max_layers + 1
    assert rows(table.read(snapshot).filter("n > 1")) == [(1, 0, 40)]
    assert snapshot.read("log").count() == 200_040
    assert not [
        name
        for name in VersionedStore(spark, str(tmp_path)).unused_folders()
        if "-1-" in name
    ]


def test_scratch_data_is_stored_under_checkpoint_dir(spark):
    df = spark.range(5)
    checkpointed_df, metrics = scratch.checkpoint_with_metrics(df, total="sum(id)")
    assert_same_rows(checkpointed_df, df)
    assert metrics == {"total": 10}
    checkpoint_dir = str(HadoopPath(spark, spark.sparkContext.getCheckpointDir()))
    assert scratch.create_scratch_folder(spark, "test").startswith(
        f"{checkpoint_dir}/test-"
    )


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = scratch.checkpoint(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_non_local_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_local_root(master)
