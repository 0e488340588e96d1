import os
import re
from pathlib import Path

import pytest

from claimtally.session import build_session
from claimtally.tuning import (
    BROADCAST_KEYS,
    BROADCAST_ROWS,
    DENSE_GROUP_ROWS,
    HOT_KEY_ROWS,
)
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with low thresholds, so small inputs exercise the large-table code paths.

    It also uses a time zone with DST and disables ANSI mode. Neither setting should affect results.
    """
    session = spark.newSession()
    for setting, value in {
        BROADCAST_ROWS: 0,
        BROADCAST_KEYS: 0,
        HOT_KEY_ROWS: 25,
        DENSE_GROUP_ROWS: 40,
    }.items():
        session.conf.set(setting.name, value)
    session.conf.set("spark.sql.shuffle.partitions", 6)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", False)
    return session


def sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def scans_of(capsys):
    def count_scans(df, column):
        """Count the file scans in the physical plan that read the column."""
        df.explain("formatted")
        return len(re.findall(rf"ReadSchema: .*\b{column}:", capsys.readouterr().out))

    return count_scans


@pytest.fixture
def counted(spark, monkeypatch):
    """Spy on `DataFrame.count` and record the columns of each DataFrame it is called on."""
    dataframe_cls = type(spark.range(0))
    recorded_columns = []
    original_count = dataframe_cls.count

    def count_spy(df):
        recorded_columns.append(df.columns)
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    return recorded_columns
