"""Command-line interface: `python -m wardlake <job> <data_dir> [options]`.

Options are generated from each job function's keyword parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from wardlake.jobs import JOBS
from wardlake.session import build_session

# Option parsers, keyed by type annotation. Mappings are passed as JSON objects.
_TYPE_PARSERS = {"int": int, "float": float, "Mapping[str, str]": json.loads}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    output_path = options.pop("save")
    spark = build_session(f"wardlake {job_name}")
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.schema(result_df.schema).parquet(output_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of tables or workbooks")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.annotation == "bool":
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = _TYPE_PARSERS.get(
                parameter.annotation.removesuffix(" | None"), str
            )
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(flag, type=arg_type, default=default, help=help_text)
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print; default: 20"
    )
    parser.add_argument(
        "--save", help="a new folder in which to keep the result as Parquet"
    )
