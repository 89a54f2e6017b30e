"""Jobs that parse saved job-manager pages and incrementally merge the results into tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobpages import configs, hive_access, status
from wardlight.jobpages.status import JOB_KEY
from wardlight.sources.inputs import read_table
from wardlight.sources.parsed import ParseResult
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import ChangeLog
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import RowView


def crawl_new_jobs(run: StreamRun) -> DataFrame:
    """Record each MapReduce job once, deduplicating across application listings."""
    processed_jobs = run.keyed_result("processed_jobs", JOB_KEY)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        listed_jobs, rejects = status.parse_listings(pages)
        with quarantining(rejects, f"{run.output}/quarantine", batch_id):
            processed_jobs.merge(listed_jobs, status.first_sightings, batch_id)

    run.each_batch(
        run.read("job_pages").filter(F.col("kind") == "app_list"), process_batch
    )
    return processed_jobs.read()


def extract_job_details(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert the latest known state and progress of each job."""
    details, rejects = status.parse_details(read_table(spark, source, "job_pages"))
    jobs = ChangeLog(spark, f"{output}/jobs", JOB_KEY)
    with quarantining(rejects, f"{output}/quarantine"):
        jobs.merge(details, status.newest_pages)
    return jobs.read()


def extract_job_counters(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert the latest counters of each job from JSON and HTML pages."""
    pages, rejects = status.parse_counter_pages(read_table(spark, source, "job_pages"))
    counters = ChangeLog(spark, f"{output}/counters", JOB_KEY)
    with quarantining(rejects, f"{output}/quarantine"):
        counters.merge(pages, status.newest_pages)
    return counters.read().select(*JOB_KEY, F.inline("counters"))


def extract_job_configs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract and store the properties of each Hive job from XML and HTML configuration pages."""
    pages, rejects = configs.parse_config_pages(read_table(spark, source, "job_pages"))
    config_table = ChangeLog(spark, f"{output}/job_configs", JOB_KEY)
    with quarantining(rejects, f"{output}/quarantine"):
        config_table.merge(pages, configs.first_configs)
    return configs.explode_properties(config_table.read())


def _write_accesses(
    pages: DataFrame, output: str, name: str, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    jobs = ChangeLog(pages.sparkSession, f"{output}/hive_jobs", JOB_KEY)
    accesses = ChangeLog(
        pages.sparkSession, f"{output}/{name}", [*JOB_KEY, "resource"], "ts"
    )
    valid_configs, rejects = configs.parse_config_pages(pages, once=True)
    with quarantining(rejects, f"{output}/quarantine"):
        jobs.merge(valid_configs, configs.first_statement_configs)

    def parse_job_statements(job_configs: DataFrame, once: bool = False) -> ParseResult:
        return hive_access.parse_statements(
            configs.extract_hive_statements(job_configs), once
        )

    view = RowView(lambda job_configs: resolve(parse_job_statements(job_configs).rows))
    for batch_id in accesses.batches_behind(jobs):
        statements, unsupported = parse_job_statements(jobs.added(batch_id), once=True)
        with quarantining(unsupported, f"{output}/unsupported_statements", batch_id):
            view.refresh(jobs, accesses, batch_id, new=resolve(statements))
    return accesses.read()


def extract_hive_access(spark: SparkSession, source: str, output: str) -> DataFrame:
    """List the tables and columns accessed by each Hive job's statement."""
    pages = read_table(spark, source, "job_pages")
    return _write_accesses(pages, output, "accesses", hive_access.accesses)


def trace_hive_columns(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Trace selected Hive columns to their source columns through subqueries, unions and views."""
    pages = read_table(spark, source, "job_pages")
    return _write_accesses(pages, output, "column_lineage", hive_access.column_lineage)
