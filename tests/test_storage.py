import os
import time

from pyspark.sql import functions as F

from optiledger.sources.storage import FILE_CLEANUP, cut_lineage


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_no_shuffle_files_stay_behind_a_materialised_frame(spark):
    setting = spark.conf.get(FILE_CLEANUP)
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    kept = cut_lineage(counts)
    deadline = time.monotonic() + 20  # executors remove them in the background
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert kept.count() == counts.count() == 10
    assert spark.conf.get(FILE_CLEANUP) == setting
