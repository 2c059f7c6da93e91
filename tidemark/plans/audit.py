"""Run and detail logs of load jobs.

A load appends one row to ``job_log`` (run id, script, status, start and
end time) and its per-file or per-period detail rows to ``job_details``
under the same run id.  Both are append-only Parquet tables beside the
loaded data; they are shown newest first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_if_exists
from tidemark.operators.keys import max_key

LOG_SCHEMA = ("run_id bigint, script_name string, status string, "
              "start_time timestamp_ntz, end_time timestamp_ntz")


def _next_run_id(spark: SparkSession, root: str) -> int:
    log = read_if_exists(spark, f"{root}/job_log")
    return max_key(log, "run_id") + 1 if log is not None else 1


def run_logged(spark: SparkSession, root: str, script: str,
               job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job`` (returning detail rows), then append its log and details.

    The details are written before the run is logged as finished; a failed
    run is logged with status ERROR and the error is raised again.
    """
    run_id = _next_run_id(spark, root)
    start = dt.datetime.now()
    try:
        details = job().withColumn("run_id", F.lit(run_id).cast("bigint"))
        details.write.mode("append").parquet(f"{root}/job_details")
        status = "SUCCESS"
    except Exception:
        status = "ERROR"
        raise
    finally:
        end = dt.datetime.now()
        spark.createDataFrame([(run_id, script, status, start, end)], LOG_SCHEMA) \
            .write.mode("append").parquet(f"{root}/job_log")
    return spark.read.parquet(f"{root}/job_details").filter(F.col("run_id") == run_id) \
        .drop("run_id")


def job_log(spark: SparkSession, root: str) -> DataFrame:
    """Run log, newest first."""
    return spark.read.parquet(f"{root}/job_log").orderBy(F.col("run_id").desc())
