"""The shared folder jobs write to, and the recommended settings."""

from __future__ import annotations

from stationflow.session import RECOMMENDED_CONF, new_folder, shared_root


def test_shared_root_is_the_session_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_new_folders_are_fresh_and_under_the_shared_root(spark):
    first, second = new_folder(spark, "job"), new_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_root(spark) + "/job-")


def test_recommended_settings_keep_the_ui_off_and_time_in_utc():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
