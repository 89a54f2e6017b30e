"""Job details, counters, configurations and the tables and columns their Hive statements access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs import jobpages
from wardlight.plans.workspace import create_batch_job_args, create_stream_run


def job_crawl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each MapReduce job in the application listings."""
    return jobpages.crawl_new_jobs(
        create_stream_run(spark, data_dir, "job_pages")
    ).drop("list_position")


def job_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state and progress of each job."""
    return jobpages.extract_job_details(
        *create_batch_job_args(spark, data_dir, "job_pages")
    )


def job_counter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the counters from each job's latest counter page."""
    return jobpages.extract_job_counters(
        *create_batch_job_args(spark, data_dir, "job_pages")
    )


def job_config_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configuration properties of each Hive job."""
    return jobpages.extract_job_configs(
        *create_batch_job_args(spark, data_dir, "job_pages")
    )


def hive_access_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables and columns each Hive statement accesses (tables only if it is nested)."""
    return jobpages.extract_hive_access(
        *create_batch_job_args(spark, data_dir, "job_pages")
    )


def hive_nested_column_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Hive statement's column lineage through subqueries, unions and views."""
    return jobpages.trace_hive_columns(
        *create_batch_job_args(spark, data_dir, "job_pages")
    )
