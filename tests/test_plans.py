"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest

from panelspark.catalog import get_all_jobs
from panelspark.sql_statements import sql_statements
from tests.support.frames import physical_plan

JOBS = get_all_jobs()
QUERY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]
JVM_ONLY_JOBS = {
    *sql_statements(),
    "normality_test",
    "kpss_test",
    "normalize_headers",
    "dataset_column_profile",
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


@pytest.mark.parametrize(
    "name", [name for name in QUERY_JOBS if not name.startswith("pooled_")]
)
def test_no_cross_join_single_partition_or_row_wise_python_udf(spark, sample_dir, name):
    plan = physical_plan(JOBS[name](spark, str(sample_dir)))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    assert plan.count(") ArrowEvalPython") <= (0 if name in JVM_ONLY_JOBS else 2)


@pytest.mark.parametrize(
    "name",
    [
        "correlation_matrix",
        "elasticity_ranking",
        "normality_test",
        "arimax_coefficient_tests",
    ],
)
def test_wide_dataset_jobs_use_single_shuffle(spark, sample_dir, name):
    assert count_shuffles(physical_plan(JOBS[name](spark, str(sample_dir)))) == 1


def test_ledger_scan_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir
):
    plan = physical_plan(JOBS["selected_period_growth"](spark, str(sample_dir)))
    assert "ReadSchema: struct<fund_id:bigint,year:int,amount:decimal(18,2)>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(amount\).*In\(year", plan)
    assert plan.index("partial_sum(amount") < plan.index(") Exchange")
