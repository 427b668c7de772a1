"""Jobs write under the session's shared checkpoint folder, a new folder per run."""

from __future__ import annotations

from ratewatch.session import new_run_dir, qualified, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_written_tables_live_under_the_shared_root(spark, small_dir):
    from ratewatch.jobs.breaker import breaker_state_batch
    files = breaker_state_batch(spark, small_dir).inputFiles()
    root = shared_root(spark).replace("file:", "")
    assert files and all(root in f for f in files)


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    assert qualified(spark, "/shared/x") == "file:/shared/x"
    try:
        hadoop.set("fs.defaultFS", "hdfs://store:8020")
        assert qualified(spark, "/shared/x") == "hdfs://store:8020/shared/x"
        assert qualified(spark, "file:/tmp/x") == "file:/tmp/x"
    finally:
        hadoop.set("fs.defaultFS", before)
