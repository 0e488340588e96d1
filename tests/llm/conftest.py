import pytest

from claimtally.llm.components import MAX_EDGES_PER_TASK
from claimtally.llm.tables import MAX_BROADCAST_DOCS, HOT_KEY_ROWS
from claimtally.tuning import BROADCAST_KEYS, BROADCAST_ROWS


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with low thresholds, so a few documents exercise the large-corpus code paths."""
    session = spark.newSession()
    thresholds = {
        MAX_BROADCAST_DOCS: 0,
        BROADCAST_KEYS: 0,
        BROADCAST_ROWS: 0,
        HOT_KEY_ROWS: 3,
        MAX_EDGES_PER_TASK: 40,
    }
    for setting, value in thresholds.items():
        session.conf.set(setting.name, value)
    session.conf.set("spark.sql.shuffle.partitions", 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(scope="module", params=["spark", "cramped_spark"])
def session(request):
    return request.getfixturevalue(request.param)
