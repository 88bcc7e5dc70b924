"""Shared fixtures for the Spark session, input data directories and query plan checks."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from halfstar.session import create_session_builder
from tests import made_up

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Tests of work distribution need the same number of tasks regardless of core count.
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override session config values for one test and restore them afterwards."""
    original_values = {}

    def set_config(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable broadcast joins so that every lookup takes the large-table code path."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def scalable_plans(spark) -> Iterator[None]:
    """Fail any action whose plan has an unscalable operator, including actions inside a job."""

    def assert_scalable_plan(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        violations = [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert not violations, f"{violations} in\n{plan}"

    with _intercept_actions(spark, assert_scalable_plan):
        yield


@pytest.fixture
def plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan, including shuffles, of every action run during a test."""
    captured_plans = []

    def record_plan(df: DataFrame) -> None:
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())

    with _intercept_actions(spark, record_plan):
        yield captured_plans


@contextmanager
def _intercept_actions(spark: SparkSession, inspect: Callable) -> Iterator[None]:
    def wrap_action(
        action: Callable, get_df: Callable[[object], DataFrame]
    ) -> Callable:
        def wrapper(target, *args, **kwargs):
            inspect(get_df(target))
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    writer_class = DataFrameWriter
    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "toArrow"):
            patch.setattr(
                df_class, name, wrap_action(getattr(df_class, name), lambda df: df)
            )
        for name in ("parquet", "saveAsTable"):
            patch.setattr(
                writer_class,
                name,
                wrap_action(getattr(writer_class, name), lambda w: w._df),
            )
        yield
