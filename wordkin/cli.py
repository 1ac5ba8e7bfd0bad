"""Command-line interface for running batch jobs and named queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wordkin.jobs.actions import run_action
from wordkin.operators.clustering.seeding import DEFAULT_SEED
from wordkin.operators.words.units import UNITS
from wordkin.plans import catalog
from wordkin.runtime.scratch import register_checkpoint_cleanup
from wordkin.runtime.session import create_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordkin", description=__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log progress and tracebacks"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    combine = commands.add_parser(
        "combine", help="compact a folder of files into a corpus"
    )
    combine.add_argument("folder", help="the folder whose top-level files are read")
    combine.add_argument("target", help="the SequenceFile dataset to create")

    deliver = commands.add_parser(
        "deliver", help="merge a folder of files into a corpus"
    )
    deliver.add_argument("folder", help="the folder whose top-level files are read")
    deliver.add_argument(
        "target", help="a combined corpus or an archive; if empty, a new archive"
    )
    deliver.add_argument(
        "--unit", choices=UNITS, help="have a new archive keep counts per unit"
    )

    sim = commands.add_parser("sim", help="count and score the word pairs of a corpus")
    sim.add_argument("target", help="the combined corpus, archive or streamed corpus")
    sim.add_argument("output", help="the folder for the four result datasets")
    sim.add_argument(
        "unit", choices=UNITS, help="what two words must share to count as a pair"
    )
    sim.add_argument(
        "--single-file", action="store_true", help="write one file per dataset"
    )

    resume = commands.add_parser("resume", help="finish a sim run that was stopped")
    resume.add_argument("output", help="the folder of the stopped run")
    resume.add_argument(
        "--target", help="its corpus, needed only if its counts are unfinished"
    )
    resume.add_argument(
        "--unit", choices=UNITS, help="its unit, if the run did not record it"
    )

    merge = commands.add_parser("merge", help="score the summed counts of earlier runs")
    merge.add_argument("runs", nargs="+", help="the output folders of those runs")
    merge.add_argument("output", help="the folder for the four merged datasets")

    kmeans = commands.add_parser("kmeans", help="cluster a Parquet table of vectors")
    kmeans.add_argument(
        "source", help="a table with the column features, and perhaps point_id"
    )
    kmeans.add_argument("output", help="the folder for centers, labels and quarantine")
    kmeans.add_argument("-k", type=int, required=True, help="the number of clusters")
    kmeans.add_argument(
        "--dimensions", type=int, required=True, help="the length of a vector"
    )
    kmeans.add_argument(
        "--iterations", type=int, help="run exactly this many, instead of MLlib"
    )
    kmeans.add_argument("--seed", type=int, default=DEFAULT_SEED)

    query = commands.add_parser(
        "query", help="run a query and store its result as Parquet"
    )
    query.add_argument(
        "name", choices=catalog.all_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument(
        "output", help="the folder for 'result' and for the query's other files"
    )

    commands.add_parser("list", help="list the queries")
    return parser


def _write_query_result(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> str:
    query = catalog.all_queries()[name]
    options = {"output": output} if catalog.writes_files(query) else {}
    query(spark, data_dir, **options).write.parquet(f"{output}/result")
    return f"{name} wrote {output}/result"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if arguments.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("wordkin").setLevel(logging.INFO)
    if command == "list":
        for name, query in catalog.all_queries().items():
            print(f"{name:30}{catalog.get_description(query)}")
        return 0

    if spark is None:
        spark = create_session()
        register_checkpoint_cleanup(spark)
    if command == "query":
        print(_write_query_result(spark, **arguments))
        return 0
    report = run_action(spark, command, **arguments)
    print(report)
    return 0 if report.succeeded else 1
