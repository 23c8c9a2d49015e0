import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from scrimlake.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def cluster_like(spark):
    from tests.support import cluster_like_session

    return cluster_like_session(spark)


@pytest.fixture(scope="module")
def run_ahead(request):
    """`run_ahead(func)` submits `func(name)` for the module's selected tests and returns the futures by name.

    A job on small tables leaves most cores idle, so several run concurrently.
    """
    module_tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in module_tests
        if "name" in test.callspec.params
    )
    with ThreadPoolExecutor(4) as pool:
        yield lambda func: {name: pool.submit(func, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    from tests.hostile import generate_fuzzed_tables
    from tests.support import write_inputs

    return write_inputs(
        tmp_path_factory.mktemp("hostile"), **generate_fuzzed_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "hostile_dir"])
def input_dir(request) -> str:
    """Run a test on both realistic tables and fuzzed tables that consist mostly of edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    return plans
