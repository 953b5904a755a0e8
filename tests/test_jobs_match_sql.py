"""Test that each job with reference SQL matches it and avoids unscalable physical operators."""

from collections import defaultdict

import pytest

from millrace.cli import discover_jobs
from millrace.plain_sql import get_job_sql
from tests.awkward import write_variants
from tests.concurrently import started_cases
from tests.support import assert_matches_sql, physical_plan

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]
CASE_CONFIG_KEY = "millrace.test.case"


@pytest.fixture(scope="module")
def computed(spark):
    """Record the DataFrames each test case executes through write, checkpoint or collect."""
    dfs_by_case = defaultdict(list)
    df_class = type(spark.range(0))

    def spy_on(action):
        def wrapper(df, *args):
            dfs_by_case[df.sparkSession.conf.get(CASE_CONFIG_KEY, None)].append(df)
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
        patch.setattr(df_class, "collect", spy_on(df_class.collect))
        patch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
        yield dfs_by_case


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory, computed):
    folders = write_variants(tmp_path_factory.mktemp("variants"))

    def compare(name: str, data: str) -> None:
        # Sessions cloned for streaming micro-batches inherit this config value.
        session = spark.newSession()
        case_id = f"{name} on {data}"
        session.conf.set(CASE_CONFIG_KEY, case_id)
        assert_matches_sql(
            JOBS[name](session, folders[data]), get_job_sql(JOBS[name]), folders[data]
        )
        executed_dfs = computed.pop(case_id)
        plans = "".join(
            map(physical_plan, executed_dfs if data == "awkward" else executed_dfs[-1:])
        )
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]

    with started_cases(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
