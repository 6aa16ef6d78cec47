import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from railtally.operators.groups import MAX_GROUP_ROWS_CONF
from railtally.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import spark_settings, write_tables

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


def sample_tables_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size limit so that every line uses the sliced query plans meant for large networks."""
    with spark_settings(spark, {MAX_GROUP_ROWS_CONF: "2"}):
        yield


@pytest.fixture
def scalable(spark, monkeypatch):
    """Return a function asserting that a DataFrame's physical plan has no unscalable operators.

    The same check is applied to every DataFrame written or checkpointed during the test.
    """

    def assert_scalable_plan(df):
        assert (
            UNSCALABLE_OPERATORS.findall(
                df._jdf.queryExecution().executedPlan().toString()
            )
            == []
        )
        return df

    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: original_checkpoint(assert_scalable_plan(df)),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: original_write(assert_scalable_plan(df))),
    )
    return assert_scalable_plan


@pytest.fixture(scope="module")
def started_cases():
    return {}


@pytest.fixture
def with_its_siblings(request, started_cases):
    """Run `check(name)` concurrently for all selected cases of a parametrized test, and report this case's result.

    A job on tiny tables leaves most cores idle, so this is several times faster than running sequentially.
    """

    def run_concurrently(check):
        if request.function not in started_cases:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                futures = {
                    case.nodeid: pool.submit(check, case.callspec.params["name"])
                    for case in cases
                }
            started_cases[request.function] = futures
        started_cases[request.function][request.node.nodeid].result()

    return run_concurrently
