"""Command-line runners that execute a job and store its outputs.

    python -m hourglass.plans.run hourly --data DIR --out DIR [--static] [--scaling max] [--approx] [--strict]
    python -m hourglass.plans.run load --data FOLDER_OF_CSV_EXPORTS --out DIR
    python -m hourglass.plans.run visits --data DIR --out DIR
    python -m hourglass.plans.run extract|dedupe|quarantine|sample|dictionary --data DIR --out DIR
    python -m hourglass.plans.run train --data DIR --out DIR
    python -m hourglass.plans.run score --data DIR --out DIR [--weights PATH]
    python -m hourglass.plans.run merge --data DIR --out DIR [--through YYYY-MM-DD]

Every writer replaces its target, so a rerun after a stop leaves one copy of each output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hourglass.operators import cleaning, demographics
from hourglass.operators.cohort import OBSERVATION_EXTRACT_COLUMNS
from hourglass.plans import profiles, training
from hourglass.plans.exports import load_exports
from hourglass.plans.hourly import HourlyJob
from hourglass.plans.static import TemporalStaticJob, assert_dataset_valid, dataset_checks
from hourglass.plans.visits import store_visit_sequences
from hourglass.session import build_session, path_exists
from hourglass.sources.sinks import write_table, write_tensor_dataset
from hourglass.sources.tables import SplitTables, Tables
from hourglass.streaming import jobs as incremental


def run_hourly(spark: SparkSession, data_dir: str, out: str, with_static: bool = False, scaling_method: str = "quantile",
               exact: bool = True, strict: bool = True) -> None:
    """Build the labelled tensor dataset, check its invariants, and store rows with the feature order."""
    tables = Tables(spark, data_dir)
    hourly = HourlyJob(tables, scaling_method=scaling_method, exact=exact)
    checks = dataset_checks(hourly.dataset, len(hourly.features), tables.admissions, hourly.hours)
    write_table(checks, f"{out}/checks")
    if strict:
        assert_dataset_valid(spark.read.parquet(f"{out}/checks"))
    if with_static:
        job = TemporalStaticJob(tables, hourly)
        write_tensor_dataset(job.dataset(), job.feature_order(), out)
    else:
        write_tensor_dataset(hourly.dataset, hourly.feature_order(), out)


def run_visits(spark: SparkSession, data_dir: str, out: str) -> None:
    """Store vocabulary and sequences; a folder with ``train``, ``validation`` and ``test`` inside is read split by split."""
    folders = {split: f"{data_dir}/{split}" for split in ("train", "validation", "test")}
    split = all(path_exists(spark, folder) for folder in folders.values())
    store_visit_sequences(SplitTables(spark, folders) if split else Tables(spark, data_dir), out)


def run_load(spark: SparkSession, data_dir: str, out: str) -> None:
    """Turn a folder of CSV exports into the tables that the other jobs read, with a report on every column."""
    write_table(load_exports(spark, data_dir, out), f"{out}/load_report")


def run_extract(spark: SparkSession, data_dir: str, out: str) -> None:
    write_table(HourlyJob(Tables(spark, data_dir)).extract.select(*OBSERVATION_EXTRACT_COLUMNS), out)


def run_dedupe(spark: SparkSession, data_dir: str, out: str) -> None:
    write_table(cleaning.deduplicate_rows(Tables(spark, data_dir).chartevents), out)


def run_quarantine(spark: SparkSession, data_dir: str, out: str) -> None:
    statuses = profiles.quarantine_bad_observations(spark, data_dir)
    profiles.write_quarantine(statuses, f"{out}/clean", f"{out}/quarantine")


def run_dictionary(spark: SparkSession, data_dir: str, out: str) -> None:
    t = Tables(spark, data_dir)
    _, dictionary = demographics.static_demographic_features(t.admissions, t.patients)
    write_table(dictionary.coalesce(1), out)


def run_sample(spark: SparkSession, data_dir: str, out: str) -> None:
    profiles.write_development_sample(spark, data_dir, out)


def run_merge(spark: SparkSession, data_dir: str, out: str, through: str | None = None) -> None:
    """Merge the newly recorded days into the hourly sums below ``out``; ``read_hourly_means`` reads them."""
    incremental.merge_daily_batches(Tables(spark, data_dir), out, through_day=through)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourglass")
    parser.add_argument("job", choices=["hourly", "visits", "extract", "dedupe", "quarantine", "dictionary", "sample",
                                        "train", "score", "merge", "load"])
    parser.add_argument("--data", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--static", action="store_true")
    parser.add_argument("--scaling", default="quantile", choices=["quantile", "max"])
    parser.add_argument("--approx", action="store_true")
    parser.add_argument("--no-strict", action="store_true")
    parser.add_argument("--weights", help="stored weights of the recurrent network")
    parser.add_argument("--through")
    parser.add_argument("--master")
    a = parser.parse_args(argv)
    spark = build_session(a.master)
    if a.job == "hourly":
        run_hourly(spark, a.data, a.out, a.static, a.scaling, not a.approx, not a.no_strict)
    elif a.job == "train":
        training.train_and_report(spark, a.data, a.out)
    elif a.job == "score":
        write_table(training.gru_scores(spark, a.data, a.weights), a.out)
    elif a.job == "merge":
        run_merge(spark, a.data, a.out, a.through)
    else:
        {"visits": run_visits, "load": run_load, "extract": run_extract, "dedupe": run_dedupe, "quarantine": run_quarantine,
         "dictionary": run_dictionary, "sample": run_sample}[a.job](spark, a.data, a.out)


if __name__ == "__main__":
    main()
