"""Submit-style entry points.  Each takes the run day (``as_of``) as its only
argument; locations come from Spark settings so schedulers pass nothing else:

* ``spark.urbanmetrics.tables`` -- folder of input tables (required);
* ``spark.urbanmetrics.output`` -- folder for exports, quarantines and new
  versions (default: a fresh folder under ``spark.checkpoint.dir``).

Example::

    spark-submit --conf spark.urbanmetrics.tables=s3a://city/warehouse \\
        -m urbanmetrics.jobs.weekly_fact_load 2024-03-11
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from urbanmetrics.session import build_session


def locations(spark: SparkSession) -> tuple[str, str | None]:
    tables = spark.conf.get("spark.urbanmetrics.tables", None)
    if not tables:
        raise SystemExit("set spark.urbanmetrics.tables to the folder of input tables")
    return tables, spark.conf.get("spark.urbanmetrics.output", None)


def session() -> SparkSession:
    return build_session("urbanmetrics-job")
