"""Run a job from the command line: ``python -m hingeline JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from hingeline import plans
from hingeline.errors import NoTrainingRowsError, OtherRunError
from hingeline.session import build_session
from hingeline.sources.stored_table import StoredTable


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or plans.jobs()
    job_help = (
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="hingeline",
        description="Run one job over a folder of input tables and show its first rows.",
        epilog="\n".join(["jobs:", *job_help]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="a folder for the outputs; the rows go to returned/"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    args = parser.parse_args(argv)
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; --help lists them")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hingeline").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if accepts_output_dir else {}
    try:
        result_df = job(spark, args.data_dir, **job_kwargs)
    except (AnalysisException, NoTrainingRowsError, OtherRunError) as error:
        parser.exit(1, f"hingeline: {error}\n")
    if args.output:
        output_table = StoredTable(spark, f"{args.output}/returned")
        output_table.replace(result_df)
        result_df = output_table.read()
    result_df.show(truncate=60)


if __name__ == "__main__":
    main()
