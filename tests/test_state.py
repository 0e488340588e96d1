"""Tests for the state directory and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimtally.sources import state as state_module
from claimtally.sources.schemas import BIGINT, DATE, Field, Table
from claimtally.sources.scratch import CHECKPOINT_DIR, scratch_table, get_checkpoint_dir
from claimtally.sources.state import ConcurrentWriteError, StateFolder, open_tables
from tests.tables import append_file

SCORES = Table(
    "scores", (Field("id", BIGINT), Field("score", BIGINT)), key=("id",), is_ledger=True
)
DAILY = SCORES.extended(
    Field("day", DATE), name="daily", partition_by="day", is_ledger=False
)


@pytest.fixture
def state(spark, state_dir):
    return StateFolder(spark, state_dir)


def make_scores(state, scores_by_id):
    values_sql = ", ".join(
        f"({'NULL' if key is None else key}, {score})"
        for key, score in scores_by_id.items()
    )
    return state.spark.sql(f"SELECT * FROM VALUES {values_sql} AS scores (id, score)")


def read_scores(tables):
    return sorted(map(tuple, tables.read(SCORES).collect()), key=str)


def test_writes_are_visible_to_other_readers_only_after_commit(state):
    with state.update() as update:
        update.append(SCORES, make_scores(state, {1: 10}))
        update.set_mark("progress", "done")
        assert read_scores(update) == [(1, 10)]
        assert read_scores(state) == []
    assert read_scores(state) == [(1, 10)]
    assert state.snapshot().mark("progress") == "done"


def test_failed_update_is_rolled_back(state):
    with pytest.raises(ZeroDivisionError), state.update() as update:
        update.append(SCORES, make_scores(state, {1: 10}))
        update.set_mark("progress", "done")
        raise ZeroDivisionError
    assert read_scores(state) == []
    assert state.snapshot().mark("progress") is None


def test_second_concurrent_commit_is_rejected(state):
    with pytest.raises(ConcurrentWriteError), state.update() as slow_update:
        slow_update.append(SCORES, make_scores(state, {1: 10}))
        with state.update() as fast_update:
            fast_update.append(SCORES, make_scores(state, {2: 20}))
    assert read_scores(state) == [(2, 20)]


def test_upsert_keeps_latest_value_and_compacts_patches(state, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_PATCHES", 2)
    expected, snapshots = {}, []
    for changes in ({1: 1, 2: 1, None: 1}, {2: 2, 3: 2}, {2: 3, None: 3}, {1: 4}):
        with state.update() as update:
            update.upsert(SCORES, make_scores(state, changes))
        expected |= changes
        snapshots.append((state.snapshot(), sorted(expected.items(), key=str)))

    for snapshot, expected_rows in snapshots:
        assert read_scores(snapshot) == expected_rows
    assert len({Path(path).parent for path in state.read(SCORES).inputFiles()}) == 1


def test_appends_are_compacted_and_earlier_versions_stay_readable(state, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_APPENDS", 2)
    for row_id in (1, 2, 3):
        with state.update() as update:
            assert update.append(SCORES, make_scores(state, {row_id: 0})).count() == 1

    assert [len(read_scores(state.snapshot(version))) for version in range(4)] == [
        0,
        1,
        2,
        3,
    ]
    assert len({Path(path).parent for path in state.read(SCORES).inputFiles()}) == 1


def test_compaction_skips_large_writes(state, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(state_module, "MAX_APPENDS", 2)
    with state.update() as update:
        large_df = update.append(
            SCORES, state.spark.range(20_000).withColumn("score", F.xxhash64("id"))
        )
        for i in (1, 2, 3):
            update.append(SCORES, make_scores(state, {-i: 0}))
            update.upsert(SCORES, make_scores(state, {0: i}))

    scores_df = state.read(SCORES)
    assert set(large_df.inputFiles()) < set(scores_df.inputFiles())
    assert len({Path(path).parent for path in scores_df.inputFiles()}) == 3
    assert sorted(map(tuple, scores_df.filter("id <= 0").collect())) == [
        (-3, 0),
        (-2, 0),
        (-1, 0),
        (0, 3),
    ]


def test_highest_id_scans_only_new_input(spark, tmp_path, state_dir, monkeypatch):
    numbered_table = SCORES.extended(is_numbered=True)
    append_file(tmp_path, SCORES, [{"id": 5}])
    state = StateFolder(spark, state_dir, str(tmp_path))
    with state.update() as update:
        update.append(
            numbered_table,
            make_scores(state, {update.highest_id(numbered_table) + 1: 0}),
        )
    with monkeypatch.context() as patch, state.update() as update:
        patch.delattr(state_module, "_highest")
        assert update.highest_id(numbered_table) == 6
    append_file(tmp_path, SCORES, [{"id": 9}])
    with state.update() as update:
        assert update.highest_id(numbered_table) == 9


def test_replace_dates_rejects_rows_outside_date_range(state):
    df = make_scores(state, {1: 1}).withColumn("day", F.lit(date(2024, 3, 9)))
    with pytest.raises(ValueError, match="outside the dates"), state.update() as update:
        update.replace_dates(DAILY, df, date(2024, 3, 1), date(2024, 3, 8))


def test_missing_table_error_includes_table_name(state):
    with pytest.raises(FileNotFoundError, match="no table daily"):
        state.read(DAILY)


def test_switching_input_dir_preserves_tables_missing_from_new_dir(
    spark, tmp_path, state_dir
):
    append_file(tmp_path / "opening", SCORES, [{"id": 1, "score": 10}])
    (tmp_path / "feed").mkdir()
    for row_id, dir_name in enumerate(["opening", "feed"], start=2):
        state = StateFolder(spark, state_dir, str(tmp_path / dir_name))
        with state.update() as update:
            update.append(SCORES, make_scores(state, {row_id: 0}))
    assert read_scores(open_tables(spark, state_dir)) == [(1, 10), (2, 0), (3, 0)]

    with pytest.raises(FileNotFoundError, match="no input folder"):
        StateFolder(spark, state_dir, str(tmp_path / "mistyped"))


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with scratch_table(spark, spark.range(3)) as df:
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
        assert df.count() == 3
    assert not scratch_dir.exists()


def test_checkpoint_dir_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR, "hdfs://cluster/shared/")
    assert get_checkpoint_dir(session) == "hdfs://cluster/shared"


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
