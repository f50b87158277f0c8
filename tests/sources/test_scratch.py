from pathlib import Path

import pytest

from railwait.errors import JobFailed
from railwait.session import session_settings
from railwait.sources import scratch
from railwait.sources.storage import Location, ManagedFolders


def test_temporary_folder_is_created_under_configured_shared_folder(spark, tmp_path):
    scratch.get_checkpoint_folder(spark)
    (tmp_path / "theirs").write_text("kept")
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.SHARED_FOLDER_SETTING: str(tmp_path),
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    with scratch.temporary_folder(session, "work") as folder:
        assert Path(folder).parent == tmp_path
    assert [file.name for file in tmp_path.iterdir()] == ["theirs"]


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "railwait.test.unset")
    with pytest.raises(JobFailed, match="all executors share"):
        scratch.create_scratch_folder(spark, "work")


def test_unmanaged_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(KeyError):
        ManagedFolders().remove(Location(spark, str(tmp_path)))
    assert tmp_path.exists()


def test_session_settings_are_restored_on_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with session_settings(spark, {key: "3"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == original_value
