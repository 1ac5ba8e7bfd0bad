"""Read and write the combined corpus, a Hadoop SequenceFile of ``Text`` file names and contents.

Spark has no DataFrame source for this format, so the records pass through an RDD. Spark's JVM
converters are used to avoid PySpark's row-by-row conversion in Python workers.
"""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.session import get_task_slots

CORPUS_SCHEMA = "file_name string, content string"

MAGIC_BYTES = b"SEQ"
TEXT_CLASS = "org.apache.hadoop.io.Text"
OUTPUT_FORMAT_CLASS = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
SERDE_UTIL_CLASS = "org.apache.spark.api.python.SerDeUtil"


def _to_records(corpus_df: DataFrame) -> RDD:
    spark = corpus_df.sparkSession
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    as_dataset = getattr(corpus_df.select("file_name", "content")._jdf, "as")
    pair_rdd = as_dataset(encoders.tuple(encoders.STRING(), encoders.STRING())).rdd()
    # A batch size of 0 enables automatic batching based on record size.
    pickled_rdd = getattr(spark._jvm, SERDE_UTIL_CLASS).pairRDDToPython(pair_rdd, 0)
    return RDD(pickled_rdd.toJavaRDD(), spark.sparkContext)


def _to_corpus(spark: SparkSession, records_rdd: RDD) -> DataFrame:
    serde_util = getattr(spark._jvm, SERDE_UTIL_CLASS)
    array_rdd = serde_util.toJavaArray(serde_util.pythonToJava(records_rdd._jrdd, True))
    schema_json = StructType.fromDDL(CORPUS_SCHEMA).json()
    return DataFrame(
        spark._jsparkSession.applySchemaToPythonRDD(array_rdd.rdd(), schema_json), spark
    )


def write_corpus(corpus_df: DataFrame, path: str) -> None:
    """Write one part file per partition of ``corpus_df``. The path must not already exist."""
    if HadoopPath(corpus_df.sparkSession, path).exists():
        raise FileExistsError(f"{path} already exists")
    _to_records(corpus_df).saveAsNewAPIHadoopFile(
        path, OUTPUT_FORMAT_CLASS, keyClass=TEXT_CLASS, valueClass=TEXT_CLASS
    )


def is_corpus_folder(spark: SparkSession, path: str) -> bool:
    """Check if ``path`` is a folder of SequenceFiles or a committed dataset with no part files."""
    folder = HadoopPath(spark, path)
    part_name = next((name for name, _ in folder.files() if name[0] not in "_."), None)
    return (
        (folder / "_SUCCESS").exists()
        if part_name is None
        else (folder / part_name).starts_with(MAGIC_BYTES)
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a combined corpus, failing if its write is still in progress or was interrupted."""
    corpus_path = HadoopPath(spark, path)
    # A straggler task may leave its temporary folder behind even after the job has succeeded.
    is_incomplete = (corpus_path / "_temporary").exists() and not (
        corpus_path / "_SUCCESS"
    ).exists()
    if is_incomplete or not corpus_path.exists():
        raise FileNotFoundError(f"{path} is missing or unfinished")
    records_rdd = spark.sparkContext.sequenceFile(
        path, TEXT_CLASS, TEXT_CLASS, minSplits=get_task_slots(spark)
    )
    return _to_corpus(spark, records_rdd)
