"""Compare every job that has an exact result with its reference SQL.

Each job runs on sample tables, edge-case tables (using the `strained` session) and empty tables.
"""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from everwas.servicedesk.__main__ import main
from everwas.servicedesk.catalogue import discover_jobs
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_empty_tables, write_edge_case_tables

JOBS = discover_jobs()
REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, small_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since jobs on tables this small spend most of their time waiting."""
    setups = {
        "sample": (spark, small_tables),
        "odd": (strained, write_edge_case_tables(tmp_path_factory.mktemp("odd"), 1)),
        "empty": (spark, write_empty_tables(tmp_path_factory.mktemp("empty"))),
    }

    def run_comparison(name: str, tables: str) -> None:
        session, data_dir = setups[tables]
        result_df = JOBS[name](session, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_job_runs_from_cli(spark, small_tables, tmp_path):
    main(["load_run_summary", small_tables, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        small_tables,
        REFERENCE_SQL["load_run_summary"],
    )
