"""Correctness and crash recovery tests for the streaming jobs."""

from __future__ import annotations

import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.building import pairwise_squared_distances, read_matrix
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    rows,
    measure_shuffle_write,
)
from tests.odd_tables import MONDAY
from wordkin.jobs.tables import AdditiveTable
from wordkin.operators.clustering.centers import Centers
from wordkin.plans import catalog, inputs, sql, streams
from wordkin.runtime.paths import HadoopPath
from wordkin.sources.tables import SCHEMAS, create_local_dataframe, read_table
from wordkin.sources.versioned import VersionedStore
from wordkin.streaming.base import StreamJob
from wordkin.streaming.points import KMeansStream, LabelStream
from wordkin.streaming.posts import DailyPairStream, WordCountStream

POINT_COLUMNS = "point_id bigint, observed_at timestamp, vector array<double>"


def deliver(job: StreamJob, batch_df: DataFrame) -> None:
    """Append a batch to the job's input directory and process all available data."""
    input_dir = str(Path(job.folder) / "inbox")
    batch_df.write.mode("append").parquet(input_dir)
    stream_df = job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
    job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def ingest_and_crash(
    job: StreamJob, batch_df: DataFrame, after_publishing: bool
) -> None:
    """Ingest a batch and crash the job just before or just after it publishes its next version."""
    publish_text = HadoopPath.publish_text

    def crash_on_publish(path: HadoopPath, text: str) -> None:
        if after_publishing:
            publish_text(path, text)
        raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopPath, "publish_text", crash_on_publish)
        deliver(job, batch_df)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_posts_are_counted_exactly_once_after_crash(
    spark, odd_dir, tmp_path, after_publishing
):
    feed_df = read_table(spark, odd_dir, "post_feed")
    deliver(WordCountStream(spark, str(tmp_path)), feed_df.where("post_id < 60"))
    crashing_job = WordCountStream(spark, str(tmp_path))
    ingest_and_crash(
        crashing_job, feed_df.where("post_id BETWEEN 40 AND 120"), after_publishing
    )
    restarted_job = WordCountStream(spark, str(tmp_path))
    deliver(restarted_job, feed_df.where("post_id > 100 OR post_id < 10"))
    assert_matches_sql(
        restarted_job.word_marginals(), streams.STREAM_WORD_COUNTS_SQL, odd_dir
    )


def test_late_and_undated_posts_are_quarantined_once(spark, odd_dir, tmp_path):
    job = DailyPairStream(spark, str(tmp_path), max_delay_hours=48)
    feed_df = read_table(spark, odd_dir, "post_feed")
    deliver(job, feed_df.where("post_id < 100"))
    deliver(job, feed_df)
    reference_sql = f"""
        SELECT post_id, if(posted_at IS NULL, 'undated', 'late') AS reason FROM {sql.FEED}
        WHERE posted_at IS NULL OR epoch_us(received_at) - epoch_us(posted_at) > 48 * 3600e6
    """
    assert_matches_sql(
        job.set_aside().select("post_id", "reason"), reference_sql, odd_dir
    )
    assert_matches_sql(
        job.daily_pairs(min_count=2), streams.STREAM_DAILY_PAIRS_SQL, odd_dir
    )


def test_daily_pairs_are_stored_without_shuffling_one_row_per_pair(
    spark, tmp_path, monkeypatch
):
    add, shuffle_records = AdditiveTable.add, {}

    def spy_add(table, snapshot, updates_df):
        shuffle_records[table.name] = measure_shuffle_write(updates_df)
        return add(table, snapshot, updates_df)

    monkeypatch.setattr(AdditiveTable, "add", spy_add)
    body = " ".join(f"w{n}" for n in range(100))
    posts = [(n, 1, *2 * [MONDAY + timedelta(days=n % 2)], body) for n in range(5)]
    job = DailyPairStream(spark, str(tmp_path), max_delay_hours=48)
    deliver(job, create_local_dataframe(spark, posts, SCHEMAS["post_feed"]))
    assert shuffle_records[job.PAIRS.name] < 4950 / 5
    pairs_df = job.daily_pairs()
    assert rows(pairs_df.groupBy("n_ab", "n_posts").count()) == [
        (2, 2, 4950),
        (3, 3, 4950),
    ]
    assert "partial_sum" not in physical_plan(pairs_df).split("- Exchange")[1]


def test_every_point_is_labelled_or_quarantined(spark, odd_dir, tmp_path):
    job = LabelStream(
        spark, str(tmp_path), inputs.start_centers(spark, odd_dir), width=12
    )
    points_df = inputs.read_raw_feature_points(spark, odd_dir)
    deliver(job, points_df.where("point_id < 0"))
    deliver(job, points_df.where("point_id >= 0"))
    processed_ids_df = (
        job.labelled().select("point_id").union(job.quarantine().select("point_id"))
    )
    assert rows(processed_ids_df) == rows(points_df.select("point_id"))
    expected_counts = {
        "missing": 1,
        "wrong_length": 3,
        "null_coordinate": 2,
        "not_finite": 3,
    }
    assert dict(job.quarantine().groupBy("status").count().collect()) == expected_counts


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_streaming_kmeans_matches_reference_daily_updates(
    shuffling_spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    dated_points_sql = f"{sql.FEATURE_POINTS} WHERE observed_at IS NOT NULL"
    points = read_matrix(dated_points_sql, "vector", "point_id", data_dir)
    days = read_matrix(
        dated_points_sql, sql.utc_day_sql("observed_at"), "point_id", data_dir
    )
    centers = read_matrix(sql.START_CENTERS, "center", "cluster_id", data_dir)
    weights = np.zeros(len(centers))
    for day in sorted(set(days)):
        daily_points = points[days == day]
        labels = pairwise_squared_distances(daily_points, centers).argmin(axis=1)
        weights /= 2
        for j in set(labels):
            cluster_points = daily_points[labels == j]
            centers[j] = (weights[j] * centers[j] + cluster_points.sum(axis=0)) / (
                weights[j] + len(cluster_points)
            )
            weights[j] += len(cluster_points)

    result_pdf = (
        streams.stream_kmeans(shuffling_spark, data_dir)
        .orderBy("cluster_id", "dim")
        .toPandas()
    )
    np.testing.assert_allclose(result_pdf.value, centers.ravel(), rtol=1e-12)
    np.testing.assert_allclose(result_pdf.weight, np.repeat(weights, 12), rtol=1e-12)


def test_each_day_is_applied_once_and_late_points_are_quarantined(spark, tmp_path):
    def make_batch_df(*values: tuple[int, float]) -> DataFrame:
        records = [(int(x), MONDAY + timedelta(days=day), [x]) for day, x in values]
        return create_local_dataframe(spark, records, POINT_COLUMNS)

    job = KMeansStream(
        spark, str(tmp_path), Centers.numbered([[0]]), width=1, decay=0.5
    )
    ingest_and_crash(
        job, make_batch_df((0, 1.0), (0, 3.0), (1, 6.0)), after_publishing=True
    )
    assert rows(job.centers()) == [(0, [2.0], 2.0)]
    deliver(job, make_batch_df((0, 99.0), (2, 8.0)))
    assert rows(job.centers()) == [(0, [6.0], 2.0)]
    assert rows(job.store.latest().read(job.TOO_LATE).select("point_id")) == [(99,)]


@pytest.mark.parametrize(
    "name", [name for name in catalog.all_queries() if "stream" in name]
)
def test_no_data_loss_with_non_atomic_folder_moves(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query = catalog.all_queries()[name]
    move_to = HadoopPath.move_to
    replay = streams.replay

    def move_non_atomically(source: HadoopPath, target: HadoopPath) -> None:
        if "/inbox/" not in str(target):
            return move_to(source, target)
        target.make_folder()
        for file_name in source.names():
            move_to(source / file_name, target / file_name)
            time.sleep(0.3)

    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "move_to", move_non_atomically)
        patch.setattr(
            streams,
            "replay",
            lambda df, *args, **kwargs: replay(df.repartition(3), *args, **kwargs),
        )
        result_df = query(spark, odd_dir, str(tmp_path))
    if reference_sql := catalog.get_reference_sql(query):
        assert_matches_sql(result_df, reference_sql, odd_dir)
    else:
        assert_same_rows(result_df, query(spark, odd_dir))
    assert (
        KMeansStream.TOO_LATE
        not in VersionedStore(spark, f"{tmp_path}/store").latest().tables
    )
