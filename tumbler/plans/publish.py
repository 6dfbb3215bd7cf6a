"""Nightly refresh: every report of the dashboard's pages and the audit, published together.

A publication is a folder of its own with one table per report.  Its last step adds one small
file to the list of publications, and readers follow the newest entry there.  So they see all
reports of one refresh or, if a report fails, still those of the one before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain
from tumbler.functions.dates import DateLike
from tumbler.plans import jobs
from tumbler.session import shared_dir

PUBLICATIONS = "number long, folder string, report string, row_count long"


def dashboard_reports(spark: SparkSession, root: str, grain: str | None = "month",
                      start: DateLike = None, end: DateLike = None) -> dict:
    """Report name -> function that computes it.  Customer segments are as of ``end``; daily
    curves inside a day mean nothing, so the cumulative evolution then runs by month."""
    period = {"grain": canonical_grain(grain), "start": start, "end": end}
    days = {"start": start, "end": end}
    curves = period | ({"grain": "month"} if period["grain"] == "daily" else {})
    return {
        "work_queues": lambda: jobs.work_queues(spark, root),
        "customer_directory": lambda: jobs.customer_directory(spark, root),
        "financial_summary": lambda: jobs.financial_summary(spark, root, **days),
        "order_details": lambda: jobs.order_details(spark, root),
        "management_summary": lambda: jobs.management_summary(spark, root, **period),
        "order_value_histogram": lambda: jobs.order_value_histogram(spark, root, **days),
        "product_performance_by_period":
            lambda: jobs.product_performance_by_period(spark, root, **period),
        "customer_pareto": lambda: jobs.customer_pareto(spark, root, **days),
        "abc_concentration": lambda: jobs.abc_concentration(spark, root, **period),
        "rfm_segments": lambda: jobs.rfm_segments(spark, root, as_of=end, start=start),
        "customer_statement": lambda: jobs.customer_statement(spark, root),
        "cohort_retention": lambda: jobs.cohort_retention(spark, root, **period),
        "cashflow_report": lambda: jobs.cashflow_report(spark, root, **period),
        "cumulative_evolution": lambda: jobs.cumulative_evolution(spark, root, **curves),
        "integrity_verdict": lambda: jobs.integrity_verdict(spark, root),
    }


def _publications(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(PUBLICATIONS).parquet(f"{target}/publications")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLICATIONS)  # nothing published yet


def publish(spark: SparkSession, reports: dict, target: str) -> DataFrame:
    """Compute and write ``reports`` (name -> function), then publish them together under
    ``target`` in place of the last publication.  Returns ``report`` and ``row_count``."""
    folder = f"{target}/reports-{uuid.uuid4().hex[:12]}"
    for name, report in reports.items():
        report().write.parquet(f"{folder}/{name}")
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count") for name in reports])
    number = (latest_number(spark, target) or 0) + 1
    (counts.select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"),
                   "report", "row_count")
     .coalesce(1).write.mode("append").parquet(f"{target}/publications"))
    return _publications(spark, target).where(F.col("folder") == folder).select(
        "report", "row_count")


def latest_number(spark: SparkSession, target: str) -> int | None:
    """Number of the newest publication under ``target``, or ``None`` before the first."""
    return _publications(spark, target).agg(F.max("number")).first()[0]


def dashboard_folder(spark: SparkSession) -> str:
    """Where reports are published unless the caller names a folder: always the same one below
    ``spark.checkpoint.dir`` (or, where only the context has a checkpoint folder, below that)."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/dashboard"


def published_report(spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """A report as last published under ``target`` (default: ``dashboard_folder``)."""
    target = target or dashboard_folder(spark)
    newest = _publications(spark, target).where(F.col("report") == name).agg(
        F.max_by("folder", F.struct("number", "folder"))).first()[0]
    if newest is None:
        raise LookupError(f"no report {name!r} has been published under {target}")
    return spark.read.parquet(f"{newest}/{name}")


def publish_reports(spark: SparkSession, root: str, grain: str | None = "month",
                    start: DateLike = None, end: DateLike = None,
                    target: str | None = None) -> DataFrame:
    """Refresh and publish every dashboard report and the audit under ``target`` (default:
    ``dashboard_folder``), in place of the last publication; returns each report's number of rows."""
    return publish(spark, dashboard_reports(spark, root, grain, start, end),
                   target or dashboard_folder(spark))
