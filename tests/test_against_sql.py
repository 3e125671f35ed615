"""Compare every query expressible in SQL with the DuckDB reference query stored alongside its code."""

import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

import recordflow
from tests.support import (
    assert_matches_sql,
    frames_written,
    plan_of,
    splitting_hot_keys,
)

SQL_FILES = {
    path.stem: path
    for path in sorted(Path(recordflow.__file__).parent.glob("*/sql/*.sql"))
}
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
# These queries need the larger sample dataset to return any rows.
RARE_FINDINGS = ["stale_assets"]


def _get_query(name: str) -> Callable:
    package = SQL_FILES[name].parents[1]
    modules = (
        import_module(f"recordflow.{package.name}.{module_info.name}")
        for module_info in pkgutil.iter_modules([package])
    )
    return next(getattr(module, name) for module in modules if hasattr(module, name))


def _run_selected_queries(
    request, test_name: str, spark, data_dir: str
) -> dict[str, Future]:
    """Return futures of each selected query's rows and executed plan. Small jobs mostly wait, so run concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]

    def run_query(query: Callable):
        result_df = query(spark, data_dir)
        return result_df.toArrow(), plan_of(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, _get_query(name)) for name in reversed(names)
        }


@pytest.fixture(scope="module")
def sample_run(request, spark, sample_dir):
    with frames_written() as written_dfs:
        return (
            _run_selected_queries(request, "test_sample_tables", spark, sample_dir),
            written_dfs,
        )


@pytest.fixture(scope="module")
def on_sample(sample_run):
    return sample_run[0]


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with splitting_hot_keys(spark):
        return _run_selected_queries(
            request, "test_odd_rows_with_hot_keys_split", spark, odd_dir
        )


@pytest.mark.parametrize(
    "name", [name for name in SQL_FILES if name not in RARE_FINDINGS]
)
def test_sample_tables(name, on_sample, sample_dir):
    table, plan = on_sample[name].result()
    assert table.num_rows
    assert_matches_sql(table, SQL_FILES[name].read_text(), sample_dir)
    for slow_operator in SLOW_OPERATORS:
        assert slow_operator not in plan


@pytest.mark.parametrize("name", RARE_FINDINGS)
def test_larger_sample_tables(name, spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    result_df = _get_query(name)(spark, data_dir)
    assert not result_df.isEmpty() and not any(
        operator in plan_of(result_df) for operator in SLOW_OPERATORS
    )
    assert_matches_sql(result_df, SQL_FILES[name].read_text(), data_dir)


def test_written_dataframes_have_no_slow_operators(sample_run):
    assert [
        plan
        for plan in map(plan_of, sample_run[1])
        if any(operator in plan for operator in SLOW_OPERATORS)
    ] == []


@pytest.mark.parametrize("name", SQL_FILES)
def test_odd_rows_with_hot_keys_split(name, on_odd_rows, odd_dir):
    table, _ = on_odd_rows[name].result()
    assert table.num_rows
    assert_matches_sql(table, SQL_FILES[name].read_text(), odd_dir)
