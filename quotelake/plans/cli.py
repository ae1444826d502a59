"""Launch one layer job from the command line: ``python -m quotelake --help``."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotelake.errors import InvalidRequestError
from quotelake.plans.jobs import CLEAN_TABLE, CURATED_COLLECTION
from quotelake.plans.launcher import JOB_TYPES, JobRequest, launch
from quotelake.schemas import STANDARD_HEADER
from quotelake.sources.files import FILE_FORMATS
from quotelake.sources.jdbc import BY_HOUR, Split
from quotelake.stores.collections import Collection, JsonCollection, MongoCollection
from quotelake.stores.databases import JdbcTable
from quotelake.stores.tables import CatalogTable, Table

# Read secrets from environment variables, because command-line arguments are visible to other users on the host.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "QUOTELAKE_JDBC_USER",
    "password": "QUOTELAKE_JDBC_PASSWORD",
}
MONGO_URI_ENV_VAR = "QUOTELAKE_MONGO_URI"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by the command-line arguments and return the number of rows written."""
    parser = build_parser()
    # Drop empty arguments, which schedulers with templated commands pass for unset flags.
    args = parser.parse_args(
        [arg for arg in (sys.argv[1:] if argv is None else argv) if arg]
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    spark_conf = single_machine_sizing(args.sparkCpu, args.sparkRam)
    spark = (
        SparkSession.builder.appName(f"quotelake {args.jobType}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        return launch(spark, build_request(spark, args))
    except InvalidRequestError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(
        prog="quotelake", description="Run the raw, clean or curated job once."
    )
    add_arg = parser.add_argument
    add_arg("--jobId", required=True, help="UUID that the status messages carry")
    add_arg("--jobType", required=True, choices=JOB_TYPES)
    add_arg("--outputPath", required=True, help="Parquet folder to overwrite")
    add_arg(
        "--replyTo",
        "--sqsQueue",
        required=True,
        help="folder or SQS queue URL for the status messages",
    )
    add_arg("--inputPath", help="path or glob that the raw or clean job reads")
    add_arg(
        "--basePath",
        help="root of the input tree; key=value folders below it become columns",
    )
    add_arg(
        "--format",
        default="CSV",
        choices=FILE_FORMATS,
        help="format of the raw job's input",
    )
    add_arg("--pattern", help="land only files with such a name, for example *.csv")
    add_arg(
        "--header",
        type=_parse_header,
        help="expected columns with commas between, or 'standard'; else most files' own",
    )
    add_arg("--rejectedPath", help="folder for the list of files with another header")
    add_arg(
        "--oneLineRecords",
        action="store_true",
        help="no field spans lines, which makes large files cheaper to read",
    )
    add_arg(
        "--numberRows",
        action="store_true",
        help="add the raw delivery order, or the clean row and load numbers",
    )
    add_arg(
        "--fractional",
        action="store_true",
        help="also curate trades of less than one contract",
    )
    add_arg(
        "--singleFile",
        action="store_true",
        help="write one Parquet file; for small outputs only",
    )
    add_arg(
        "--requireOutput",
        action="store_true",
        help="fail, and overwrite nothing, if there are no rows",
    )
    add_arg("--table", default=CLEAN_TABLE, help="name of the clean table")
    add_arg(
        "--jdbcUrl",
        help=f"database of the clean table; credentials in {' and '.join(JDBC_CREDENTIAL_ENV_VARS.values())}",
    )
    add_arg(
        "--jdbcClass",
        help="JDBC class to connect with, needed if its jar comes with --jars or --packages",
    )
    add_arg(
        "--splitColumn",
        help="indexed number or date column by which connections share a read; by default the hour",
    )
    add_arg(
        "--splitParts",
        type=int,
        default=BY_HOUR.parts,
        help="with --splitColumn, the number of connections",
    )
    add_arg(
        "--tablePath",
        help="without --jdbcUrl, the folder of the clean table in Spark's catalog",
    )
    add_arg(
        "--mongoDb",
        help=f"MongoDB database of the curated collection; its address in {MONGO_URI_ENV_VAR}",
    )
    add_arg(
        "--mongoCollection",
        default=CURATED_COLLECTION,
        help="name of the curated collection",
    )
    add_arg(
        "--collectionPath",
        help="without --mongoDb, the folder that keeps the collection as JSON Lines",
    )
    add_arg(
        "--sparkCpu",
        type=int,
        help="with --sparkRam, run on this machine alone; 1024 units are one core",
    )
    add_arg(
        "--sparkRam", type=int, help="with --sparkCpu, the memory of that run in MiB"
    )
    add_arg(
        "--ecsTaskDefinition", help="accepted from container schedulers and not used"
    )
    return parser


def single_machine_sizing(
    cpu_units: int | None, memory_mib: int | None
) -> dict[str, str]:
    """Return local-mode Spark config for one container. Defers to ``spark-submit`` unless both sizes are given."""
    if cpu_units is None or memory_mib is None:
        return {}
    return {
        "spark.master": f"local[{max(1, cpu_units // 1024)}]",
        "spark.driver.memory": f"{memory_mib}m",
    }


def build_request(spark: SparkSession, args: argparse.Namespace) -> JobRequest:
    """Build a ``JobRequest`` from parsed command-line arguments."""
    return JobRequest(
        job_id=args.jobId,
        job_type=args.jobType,
        output_path=args.outputPath,
        reply_to=args.replyTo,
        base_path=args.basePath,
        input_path=args.inputPath,
        table=_build_table(spark, args),
        collection=_build_collection(spark, args),
        file_format=args.format,
        pattern=args.pattern,
        header=args.header,
        rejected_path=args.rejectedPath,
        multi_line=not args.oneLineRecords,
        number_rows=args.numberRows,
        fractional=args.fractional,
        single_file=args.singleFile,
        require_files=True,
        require_output=args.requireOutput,
    )


def _parse_header(text: str) -> list[str] | None:
    return {"any": None, "standard": list(STANDARD_HEADER)}.get(text, text.split(","))


def _build_table(spark: SparkSession, args: argparse.Namespace) -> Table | None:
    if args.jdbcUrl:
        properties = {
            name: os.environ[env_var]
            for name, env_var in JDBC_CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        if args.jdbcClass:
            properties["driver"] = args.jdbcClass
        split = (
            Split(args.splitColumn, args.splitParts) if args.splitColumn else BY_HOUR
        )
        return JdbcTable(spark, args.jdbcUrl, args.table, properties, split)
    return CatalogTable(spark, args.table, args.tablePath) if args.tablePath else None


def _build_collection(
    spark: SparkSession, args: argparse.Namespace
) -> Collection | None:
    if args.mongoDb:
        return MongoCollection(
            spark, args.mongoDb, args.mongoCollection, os.environ.get(MONGO_URI_ENV_VAR)
        )
    return JsonCollection(spark, args.collectionPath) if args.collectionPath else None
