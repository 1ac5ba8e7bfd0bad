"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.session import get_task_slots

SCHEMAS = {
    "blog_files": "file_path string, modified_at timestamp, content binary",
    "blog_corpus": "file_name string, content string",
    "post_feed": (
        "post_id bigint, blog_id bigint, posted_at timestamp, received_at timestamp, body string"
    ),
    "pair_requests": "request_id bigint, word_a string, word_b string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "feature_points": (
        "point_id bigint, source_id bigint, observed_at timestamp, features array<double>"
    ),
    "plane_points": "point_id bigint, x double, y double",
    "start_centers": "cluster_id bigint, center array<double>",
    "trial_centers": "center_id bigint, trial_id bigint, center array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`SCHEMAS`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def has_few_row_groups(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Check if the table's estimated row group count is too low for a scan to use all cores."""
    table_path = HadoopPath(spark, f"{data_dir}/{table_name}.parquet")
    return max(
        table_path.n_files(), table_path.size() // ROW_GROUP_BYTES
    ) < get_task_slots(spark)


def repartition_if_small(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source table has too few row groups to use them.

    Other tables are already scanned in parallel and are not shuffled.
    """
    spark = df.sparkSession
    return (
        df.repartition(get_task_slots(spark))
        if has_few_row_groups(spark, data_dir, table_name)
        else df
    )
