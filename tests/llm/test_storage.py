import time

from lossledger.llm.storage import SHUFFLE_CLEANUP, Workspace


def test_stored_tables_leave_no_shuffle_files(spark):
    """Files of the shuffle go as soon as the table is written, and the session's own setting stays."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: files.getAllFiles().mkString(" ").count("shuffle_")
    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = Workspace(spark, "storage").keep(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
