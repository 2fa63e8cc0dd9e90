"""Markers and versioned publishes on the Hadoop file system API."""

import os

from tarmac.sinks import storage, tables


def test_marker_is_written_once_and_kept(spark, scratch):
    path = os.path.join(scratch, "_commits", "v1")
    storage.write_marker(spark, path, "first")
    storage.write_marker(spark, path, "second")
    assert storage.read_marker(spark, path) == "first"
    assert [n for n in os.listdir(os.path.dirname(path)) if not n.endswith(".crc")] == ["v1"]


def test_newest_committed_version_is_current(spark, scratch):
    root = os.path.join(scratch, "published")
    assert tables.current_version(spark, root) is None
    first, second = tables.new_version(), tables.new_version()
    assert first < second
    tables.commit_version(spark, root, first)
    tables.commit_version(spark, root, second, "note")
    assert tables.current_version(spark, root) == second
    assert tables.commit_note(spark, root, second) == "note"


def test_materialized_frames_live_under_the_checkpoint_folder(spark):
    df = storage.materialize(spark, spark.range(5), "probe")
    root = spark.conf.get("spark.checkpoint.dir")
    assert df.count() == 5
    assert any(root.rstrip("/") in f for f in df.inputFiles())
