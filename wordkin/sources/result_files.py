"""Read and write the four text datasets produced by a scoring run."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.scratch import create_scratch_folder, get_shared_root
from wordkin.sources.single_file import is_mounted, merge_part_files

SUCCESS_MARKER = "_SUCCESS"
RUN_METADATA_FILE = "_run.json"

# Regex for the text representation of each field type.
FIELD_PATTERNS = {
    "string": r"[^(),\s]+",
    "bigint": r"[0-9]+",
    "double": r"(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|NaN)",
}


@dataclass(frozen=True)
class Dataset:
    """A dataset's folder name and line format: word columns followed by one value column."""

    name: str
    layout: str
    words: tuple[str, ...]
    value: str
    value_type: str

    def format(self, rows: DataFrame) -> DataFrame:
        """Serialize typed rows as text lines."""
        prefix, *separators = self.layout.split("{}")
        fields = (f"string({field})" for field in (*self.words, self.value))
        concat_args = (
            f"{field}, '{separator}'" for field, separator in zip(fields, separators)
        )
        return rows.selectExpr(f"concat('{prefix}', {', '.join(concat_args)}) AS value")

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse text lines into typed rows. Reading a malformed line fails the job."""
        field_types = [*("string" for _ in self.words), self.value_type]
        escaped_layout = "{}".join(map(re.escape, self.layout.split("{}")))
        pattern = escaped_layout.format(
            *(FIELD_PATTERNS[field_type] for field_type in field_types)
        )
        parse_expr = rf"""
            if(value RLIKE r'\A{pattern}\z',
               split(replace(replace(value, '('), ')'), ','),
               raise_error(concat('malformed line in {self.name}: ', value)))
        """
        return lines_df.select(
            evaluate_once(F.expr(parse_expr)).alias("fields")
        ).selectExpr(
            *(
                f"fields[{position}] AS {word}"
                for position, word in enumerate(self.words)
            ),
            f"cast(fields[{len(self.words)}] AS {self.value_type}) AS {self.value}",
        )


TOTAL_COUNT = Dataset("num.dat", "{}", (), "n_units", "bigint")
WORD_COUNTS = Dataset("single.dat", "({},{})", ("word",), "n_word", "bigint")
PAIRS = Dataset("pairs.dat", "(({},{}),{})", ("word_a", "word_b"), "n_ab", "bigint")
SCORES = Dataset(
    "similarities.dat", "(({},{}),{})", ("word_a", "word_b"), "similarity", "double"
)

COUNT_DATASETS = (TOTAL_COUNT, WORD_COUNTS, PAIRS)
DATASETS = (*COUNT_DATASETS, SCORES)


@dataclass(frozen=True)
class RunMetadata:
    """The parameters of a run. None means unknown, e.g. for output written by another program."""

    unit: str | None = None
    corpus: str | None = None
    single_file: bool = False

    def check(self, **expected_values: str | None) -> None:
        """Raise ``ValueError`` if ``unit`` or ``corpus`` conflicts with a known recorded value."""
        for name, expected in expected_values.items():
            recorded = getattr(self, name)
            if None not in (expected, recorded) and expected != recorded:
                raise ValueError(f"the run's {name} is {recorded}, not {expected}")


def _write_parts(lines_df: DataFrame, folder: HadoopPath) -> None:
    lines_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).text(str(folder))


def _write_lines(lines_df: DataFrame, path: str, single_file: bool) -> None:
    spark = lines_df.sparkSession
    folder = HadoopPath(spark, path)
    if not single_file:
        _write_parts(lines_df, folder)
    elif is_mounted(folder) and is_mounted(HadoopPath(spark, get_shared_root(spark))):
        if folder.exists():
            raise FileExistsError(f"{folder} already exists")
        staging_path = (
            HadoopPath(spark, create_scratch_folder(spark, "lines")) / "parts"
        )
        _write_parts(lines_df, staging_path)
        merge_part_files(spark, staging_path, folder)
        (folder / SUCCESS_MARKER).publish_text("")
    else:
        _write_parts(lines_df.repartition(1), folder)


class ResultFolder:
    """The output folder of one scoring run. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folder(self, dataset: Dataset) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{dataset.name}")

    def origin(self) -> RunMetadata:
        metadata_path = HadoopPath(self.spark, f"{self.path}/{RUN_METADATA_FILE}")
        return (
            RunMetadata(**json.loads(metadata_path.read_text()))
            if metadata_path.exists()
            else RunMetadata()
        )

    def begin(self, metadata: RunMetadata) -> None:
        """Record the run metadata. Call this before writing any dataset."""
        if metadata != self.origin():
            metadata_path = HadoopPath(self.spark, f"{self.path}/{RUN_METADATA_FILE}")
            metadata_path.publish_text(json.dumps(asdict(metadata)))

    def is_started(self, dataset: Dataset) -> bool:
        return self._folder(dataset).exists()

    def is_finished(self, dataset: Dataset) -> bool:
        return (self._folder(dataset) / SUCCESS_MARKER).exists()

    def write(
        self, dataset: Dataset, rows: DataFrame, single_file: bool = False
    ) -> None:
        """Write a new dataset.

        With ``single_file``, the lines are still computed in parallel. On a mounted file system,
        they are also copied in parallel. Other file systems allow only one writer per file.
        """
        _write_lines(dataset.format(rows), str(self._folder(dataset)), single_file)

    def complete(
        self, dataset: Dataset, rows: DataFrame, single_file: bool = False
    ) -> None:
        """Resume an interrupted write by appending the ``rows`` missing from the dataset.

        Spark commits only complete part files, so existing ones are kept. New files are staged
        separately, because committing in place would also publish the earlier job's leftover task
        output.
        """
        if not self.is_started(dataset):
            self.write(dataset, rows, single_file)
            return
        folder = self._folder(dataset)
        existing_df = dataset.parse(self.spark.read.text(str(folder)))
        missing_df = rows.join(
            existing_df, list(dataset.words) or dataset.value, "left_anti"
        )
        staging_path = folder.make_temporary_subfolder("_completing") / "parts"
        _write_lines(dataset.format(missing_df), str(staging_path), single_file)
        has_parts = any(name.startswith("part-") for name in folder.names())
        for name in staging_path.names():
            if name != SUCCESS_MARKER and (
                (staging_path / name).size() or not has_parts
            ):
                (staging_path / name).move_to(folder / name)
        (folder / SUCCESS_MARKER).publish_text("")

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a fully written dataset as typed rows."""
        if not self.is_finished(dataset):
            raise FileNotFoundError(f"{self._folder(dataset)} is missing or unfinished")
        return dataset.parse(self.spark.read.text(str(self._folder(dataset))))

    def read_total(self) -> int:
        rows = self.read(TOTAL_COUNT).take(2)
        if len(rows) != 1:
            raise ValueError(f"{self._folder(TOTAL_COUNT)} must hold exactly one line")
        return rows[0].n_units

    def read_items(self, dataset: Dataset) -> DataFrame:
        """Read any dataset as ``(dataset, item, value)``, with comma-separated words as the item."""
        return self.read(dataset).select(
            F.lit(dataset.name).alias("dataset"),
            F.concat_ws(",", *dataset.words).alias("item"),
            F.col(dataset.value).cast("double").alias("value"),
        )

    def sizes(self) -> dict[Dataset, int]:
        """Return the stored total unit count and the line count of each other dataset."""
        line_counts = {
            dataset: self.spark.read.text(str(self._folder(dataset))).count()
            for dataset in (WORD_COUNTS, PAIRS, SCORES)
        }
        return {TOTAL_COUNT: self.read_total(), **line_counts}
