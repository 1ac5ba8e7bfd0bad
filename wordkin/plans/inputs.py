"""Shared readers that load query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.clustering import points
from wordkin.operators.clustering.centers import Centers, collect_centers
from wordkin.operators.words import units
from wordkin.operators.words.index import WordIndex
from wordkin.sources.tables import has_few_row_groups, read_table, repartition_if_small

FEATURE_WIDTH = 12
EMBEDDING_WIDTH = 64
PLANE_COLUMNS = ("x", "y")

# Pairs with fewer co-occurrences than this are more likely noise than real associations.
MIN_SUPPORT = 5


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning it if small so expensive per-row work uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blog_corpus")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the delivery's top-level files."""
    return units.files_to_corpus(
        read_repartitioned_table(spark, data_dir, "blog_files")
    ).drop("modified_at")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corpus posts, repartitioning those from large files, or all if the table is small."""
    is_small = has_few_row_groups(spark, data_dir, "blog_corpus")
    return units.extract_and_repartition_posts(
        corpus(spark, data_dir), 0 if is_small else units.LARGE_FILE_BYTES
    )


def read_word_sets(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    return units.word_sets(units.split_units(read_posts(spark, data_dir), unit))


def build_word_index(
    spark: SparkSession, data_dir: str, unit: str, min_count: int = 1
) -> WordIndex:
    return WordIndex.of(read_word_sets(spark, data_dir, unit), min_count=min_count)


def read_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.deduplicate_feed_posts(read_table(spark, data_dir, "post_feed"))


def read_raw_feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feature points, including those with invalid vectors."""
    return read_table(spark, data_dir, "feature_points").withColumnRenamed(
        "features", "vector"
    )


def feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.filter_valid(read_raw_feature_points(spark, data_dir), FEATURE_WIDTH)


def plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    df = points.with_vector(read_table(spark, data_dir, "plane_points"), PLANE_COLUMNS)
    return points.filter_valid(df, len(PLANE_COLUMNS))


def read_raw_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all embeddings as points, including those with invalid vectors."""
    df = points.with_vector(read_table(spark, data_dir, "embeddings"), "embedding")
    return df.selectExpr("vec_id AS point_id", "label", "vector")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.filter_valid(read_raw_embeddings(spark, data_dir), EMBEDDING_WIDTH)


def start_centers(spark: SparkSession, data_dir: str) -> Centers:
    """Collect the valid initial centers to the driver after a size check."""
    return collect_centers(read_table(spark, data_dir, "start_centers"), FEATURE_WIDTH)
