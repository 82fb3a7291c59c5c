"""Command-line interface for running jobs on a directory of tables or on user-supplied files and URL lists."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxassay.jobs import JOBS
from rxassay.operators.quantiles import FENCE_FACTOR
from rxassay.plans.dictionary import records_from_list
from rxassay.plans.large_file import curate_csv_file
from rxassay.plans.loop import curate_folder
from rxassay.session import get_session
from rxassay.sources.catalogs import read_catalog
from rxassay.sources.dictionaries import read_dictionary
from rxassay.sources.outputs import replace_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxassay", description="Catalog-driven data quality on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    loop_parser = subparsers.add_parser(
        "loop", help="run the quality loop over a folder of delivered files of any size"
    )
    loop_parser.set_defaults(action=_run_loop, job="run_quality_loop")
    loop_parser.add_argument(
        "--raw", required=True, help="folder with one subfolder of files per source"
    )
    loop_parser.add_argument(
        "--registry", required=True, help="workbook or CSV file of the known sources"
    )
    loop_parser.add_argument("--edits", help="Parquet table of the stewards' edits")
    loop_parser.add_argument(
        "--catalog", help="hand-kept CSV catalog to use in place of the inferred one"
    )
    file_parser = subparsers.add_parser(
        "file", help="profile, repair and profile again one CSV file of any size"
    )
    file_parser.set_defaults(action=_curate_file, job="curate_csv_file")
    file_parser.add_argument("path", help="the file")
    file_parser.add_argument(
        "--catalog", required=True, help="CSV catalog with rules for the file's name"
    )
    for side in ("lower", "upper"):
        file_parser.add_argument(
            f"--{side}",
            type=float,
            default=FENCE_FACTOR,
            help=f"multiplier of the {side} fence",
        )
    urls_parser = subparsers.add_parser(
        "urls", help="add the pages of a plain list of URLs to the record store"
    )
    urls_parser.set_defaults(action=_store_listed_pages, job="records_from_list")
    urls_parser.add_argument("path", help="text file with one index URL per line")
    urls_parser.add_argument(
        "--details", action="store_true", help="the lines are detail URLs"
    )
    urls_parser.add_argument(
        "--pages", required=True, help="Parquet table of the fetched pages"
    )
    for subparser in (loop_parser, file_parser):
        subparser.add_argument(
            "--dictionary",
            required=True,
            help="JSON file of drug records, or a record store",
        )
    for subparser in (run_parser, loop_parser, file_parser, urls_parser):
        subparser.add_argument(
            "--output", required=True, help="folder for everything that is written"
        )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, options.data, options.output)
        if accepts_output_dir
        else job(spark, options.data)
    )


def _run_loop(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    edits = spark.read.parquet(options.edits) if options.edits else None
    catalog = read_catalog(spark, options.catalog) if options.catalog else None
    files = curate_folder(
        spark,
        options.raw,
        options.registry,
        options.dictionary,
        options.output,
        edits,
        catalog,
    )
    return files.drop("column_types", "unique_columns")


def _curate_file(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    catalog = read_catalog(spark, options.catalog)
    dictionary = read_dictionary(spark, options.dictionary)
    records = curate_csv_file(
        options.path, catalog, dictionary, options.output, options.lower, options.upper
    )
    return records.groupBy("raw_overall", "curated_overall").count()


def _store_listed_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return records_from_list(
        spark.read.parquet(options.pages), options.path, options.output, options.details
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(
                f"{name:{max(map(len, JOBS)) + 2}}{inspect.getdoc(job).splitlines()[0]}"
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxassay").setLevel(logging.INFO)
    result = options.action(get_session(), options)
    replace_table(result, f"{options.output}/results/{options.job}").show(truncate=40)
