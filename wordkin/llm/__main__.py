"""Apply one operator to the tables of a data folder, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wordkin.llm import queries
from wordkin.runtime.scratch import register_checkpoint_cleanup
from wordkin.runtime.session import create_session

QUERIES = (
    queries.quality_rules,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.secrets,
    queries.source_mix,
    queries.quote_free_chats,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query, creating a SparkSession if none is provided."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m wordkin.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:23}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of those listed below",
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="the table to create")
    args = parser.parse_args(argv)
    if spark is None:
        spark = create_session()
        register_checkpoint_cleanup(spark)
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)
    print(f"{args.query} wrote {args.output}")


if __name__ == "__main__":
    main()
