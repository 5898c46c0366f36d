"""Output locations come from the session, never from a machine-local default."""

from __future__ import annotations

from reviewlens import config


def test_output_root_prefers_explicit_setting(spark, scratch):
    spark.conf.set(config.OUTPUT_DIR_CONF, scratch + "/out/")
    try:
        assert config.output_root(spark) == scratch + "/out"
        first, second = config.new_run_dir(spark, "job"), config.new_run_dir(spark, "job")
        assert first != second and first.startswith(scratch + "/out/job/")
    finally:
        spark.conf.unset(config.OUTPUT_DIR_CONF)


def test_output_root_defaults_under_checkpoint_dir(spark):
    assert config.output_root(spark) == config.checkpoint_dir(spark).rstrip("/") + "/reviewlens"


def test_cluster_settings_apply_to_a_session(spark):
    settings = config.cluster_settings()
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    for key in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.enabled"):
        previous = spark.conf.get(key)
        spark.conf.set(key, settings[key])
        assert spark.conf.get(key) == settings[key]
        spark.conf.set(key, previous)
