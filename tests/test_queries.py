"""Test every query against its reference SQL on typical, edge-case and empty tables.

The edge-case tables run in a session with broadcasting disabled, to cover both join strategies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_same_table, physical_plan, run_sql
from wordkin.plans import catalog
from wordkin.runtime.scratch import checkpoint

QUERIES = catalog.all_queries()
WITH_UNDEFINED_RESULTS = (
    "similarity_single_files",
    "pair_similarity_terms",
    "pair_association_measures",
    "requested_pair_scores",
    "score_rank_agreement",
    "center_distances",
    "kmeans_labels",
    "stream_nearest_center",
    "stream_cluster_drift",
)
CASES = [
    *product(["small_dir", "odd_dir", "empty_dir"], QUERIES),
    *product(["undefined_dir"], WITH_UNDEFINED_RESULTS),
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def with_plan_check(action: Callable) -> Callable:
    """Wrap ``action`` to fail if any DataFrame argument's plan has an unscalable operator."""

    def wrapper(*args, **kwargs):
        for plan in (physical_plan(arg) for arg in args if isinstance(arg, DataFrame)):
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
        return action(*args, **kwargs)

    return wrapper


@pytest.fixture(scope="module", autouse=True)
def plan_checks() -> Iterator[None]:
    """Check the plan of every DataFrame a query checkpoints, collects, counts or writes."""
    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                DataFrame, action, with_plan_check(getattr(DataFrame, action))
            )
        patch.setattr(
            DataFrameWriter, "__init__", with_plan_check(DataFrameWriter.__init__)
        )
        yield


def test_plan_check_detects_cross_join_before_checkpoint(spark):
    with pytest.raises(AssertionError):
        checkpoint(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def check(spark: SparkSession, name: str, data_dir: str) -> int:
    """Run a query, compare it with its reference SQL if any, and return the row count."""
    result_table = QUERIES[name](spark, data_dir).toArrow()
    reference_sql = catalog.get_reference_sql(QUERIES[name])
    if reference_sql is not None:
        assert_same_table(result_table, run_sql(reference_sql, data_dir))
    return result_table.num_rows


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in selected_tests:
        name = item.callspec.params["name"]
        tables = item.callspec.params["tables"]
        session_fixture = "shuffling_spark" if tables == "odd_dir" else "spark"
        spark, data_dir = map(request.getfixturevalue, (session_fixture, tables))
        futures[name, tables] = pool.submit(check, spark, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, name, tables):
    n_rows = outcomes[name, tables].result()
    assert (
        n_rows > 0 or tables != "odd_dir"
    ), "the odd tables should give every query some work"


def test_every_sql_constant_has_matching_query():
    names = (name for module in catalog.MODULES for name in vars(module))
    sql_constants = {name for name in names if name.endswith("_SQL")}
    assert sql_constants <= {f"{name.upper()}_SQL" for name in QUERIES}
