from types import SimpleNamespace

import pytest

from panelrank.session import (
    broadcast_if_small,
    checkpoint,
    new_scratch_path,
    ensure_checkpoint_dir,
    run_concurrently,
)


def make_stub_session(master, checkpoint_dirs):
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={})


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint(new_session.range(3)).count() == 3
    assert any(tmp_path.rglob("part-*")) and new_scratch_path(new_session).startswith(
        str(tmp_path)
    )
    assert (
        ensure_checkpoint_dir(spark) == original_dir
        and original_dir in spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_stub_session("yarn", checkpoint_dirs))
    assert [
        ensure_checkpoint_dir(make_stub_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_broadcast_hint_is_applied_only_to_small_tables(spark, large_groups, capsys):
    for num_rows, expect_broadcast in ((2, True), (3, False)):
        broadcast_if_small(spark.range(num_rows)).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "research")
    results = run_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("team")), range(9)
    )
    sc.setLocalProperty("team", None)
    assert results == [(i, "research") for i in range(9)]
