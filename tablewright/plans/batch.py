"""Batch entry point that reads the four inputs and writes the five job outputs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import FEEDS, WORKBOOK_FEED, require_inputs
from tablewright.plans import jobs
from tablewright.plans.run import Run

logger = logging.getLogger(__name__)

# A job writes the named output and returns the rows read back from it.
Job = Callable[[Run, str], DataFrame]

INPUTS = (*(feed.name for feed in FEEDS), "results")


def _make_save_job(build_df: Callable[[Run], DataFrame]) -> Job:
    return lambda run, name: run.save(name, lambda: build_df(run))


JOBS: Mapping[str, Job] = {
    "coffee_revenue_job": _make_save_job(jobs.coffee_revenue),
    "results_load_job": _make_save_job(lambda run: run.table("results")),
    "workbook_load_job": _make_save_job(lambda run: run.load(WORKBOOK_FEED).records),
    "bios_export_job": jobs.export_bios,
    "bios_classify_job": _make_save_job(jobs.classified_bios),
}


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
    to_run: Mapping[str, Job] = JOBS,
) -> DataFrame:
    """Run each job, writing to ``<output_dir>/<job name>``, and return the output row counts.

    Nothing is written if an input is missing. If the previous run in this directory was
    interrupted, it is resumed and its completed steps are skipped. Set ``resume=False`` to force
    a full rerun, for example if the inputs have changed since the interruption.
    """
    require_inputs(spark, data_dir, INPUTS)
    run = Run.start(spark, data_dir, output_dir)
    run_log = run.output("_runs")
    last_state = run_log.state()
    if (
        resume
        and last_state.get("data_dir") == run.data_dir
        and not last_state["is_finished"]
    ):
        run = replace(run, run_id=last_state["run_id"])
        logger.info("resuming run %s", run.run_id)

    run_log.commit([], run_id=run.run_id, data_dir=run.data_dir, is_finished=False)
    counts = []
    for name, job in to_run.items():
        output_df = job(run, name)
        counts.append(
            output_df.agg(F.lit(name).alias("job_name"), F.count("*").alias("n_rows"))
        )
        logger.info("%s is in %s", name, run.output(name).folder)
    run_log.commit([], run_id=run.run_id, data_dir=run.data_dir, is_finished=True)
    return reduce(DataFrame.unionByName, counts)
