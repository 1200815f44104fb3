"""Work folders live under the session's checkpoint folder."""

from __future__ import annotations

from sightline.session import RECOMMENDED_CONF, checkpoint_dir, new_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job/") and b.startswith(root + "/job/")


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
