import os
import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rakewell.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests import awkward_tables
from tests.comparing import Tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def load_test_tables(name: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Tables(f"{os.environ['TEST_DATA_DIR']}/{name}")


@pytest.fixture(scope="session")
def small() -> Tables:
    return load_test_tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> Tables:
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder)
    return Tables(str(folder))


@pytest.fixture
def cluster_plans(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables use the query plans intended for very large ones."""
    settings = {
        MAX_GROUP_ROWS: "60",
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small plans", "cluster plans"])
def both_plans(request: pytest.FixtureRequest) -> None:
    if request.param == "cluster plans":
        request.getfixturevalue("cluster_plans")


@pytest.fixture
def shuffles(
    spark: SparkSession,
    monkeypatch: pytest.MonkeyPatch,
    capsys: pytest.CaptureFixture[str],
) -> Callable[[DataFrame], list[set[str]]]:
    """Return a function listing each shuffle's columns in a plan and in plans checkpointed since its last call."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return get_shuffle_columns
