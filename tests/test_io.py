import os
import time

from pyspark.sql import functions as F

from tidemark.io import SHUFFLE_CLEANUP, work_path, write_table


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for folder in folders for _, _, names in os.walk(folder.getAbsolutePath()) for name in names
            if name.startswith("shuffle_") and name.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffle_files(spark)
    stored = write_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), work_path(spark, "io"))
    until = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert stored.count() == 7
