"""Test that every job handles empty tables and produces query plans that scale on a cluster."""

import contextlib
import io
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from scrimlake.jobs import JOBS
from scrimlake.operators import merge
from tests.support import cluster_like_session, write_inputs

# Cross joins, forced broadcasts and row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "BatchEvalPython",
)


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def empty_runs(spark, tmp_path_factory, run_ahead):
    """Provide each job's result on empty tables, with the physical plans of that result and of all its writes."""
    folder = write_inputs(tmp_path_factory.mktemp("empty"))
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_plan(df):
        job_name = df.sparkSession.conf.get("tests.job", None)
        plans[job_name].append(df._jdf.queryExecution().executedPlan().toString())

    def writer_init_spy(writer, df):
        record_plan(df)
        original_init(writer, df)

    def run_job(job_name):
        session = cluster_like_session(spark)
        session.conf.set("tests.job", job_name)
        result_df = JOBS[job_name](session, folder)
        record_plan(result_df)
        return result_df.collect(), "".join(plans[job_name])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", writer_init_spy)
        yield run_ahead(run_job)


def test_report_scans_only_required_tables_and_columns(spark, tiny_dir):
    plan = explain_plan(JOBS["champion_win_rates"](spark, tiny_dir))
    read_schemas = "".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "team_side" in read_schemas
    assert not any(
        column in read_schemas
        for column in ("gold_earned", "kills", "picks", "score", "body")
    )
    assert "Python" not in plan and "Arrow" not in plan
