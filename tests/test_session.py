"""Tests that jobs inherit the caller's Spark session settings without modifying them."""

from meterlake.session import run_concurrently, clone_session


def test_cloned_session_inherits_config_and_isolates_overrides(
    spark, no_automatic_broadcast
):
    assert spark.conf.get("spark.driver.extraJavaOptions")
    cloned_session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get("spark.sql.caseSensitive")
        for session in (spark, cloned_session)
    ] == ["false", "true"]


def test_concurrent_jobs_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert run_concurrently(spark, sc.getLocalProperty, [pool_key, pool_key]) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty(pool_key, None)
