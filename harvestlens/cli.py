"""Command-line interface with one subcommand per job and job parameters as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence

from harvestlens.catalog import all_jobs
from harvestlens.session import build_session
from harvestlens.sources.csv_files import write_csv


def _get_job_parameters(job_func: Callable) -> dict[str, object]:
    """Return a job's parameters after ``spark`` and ``data_dir``, mapped to their defaults."""
    parameters = list(inspect.signature(job_func).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = "default: %(default)s"
    if dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, field, value)
    elif name == "output_dir":
        parser.add_argument(
            flag, help="folder for the job's tables; without it they are not kept"
        )
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        parser.add_argument(flag, action=action, default=default, help=help_text)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, metavar="NAME", help=help_text
        )
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _get_option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if dataclasses.is_dataclass(default):
        fields = {
            field: _get_option_value(args, field, field_default)
            for field, field_default in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    value = getattr(args, name)
    return tuple(value) if isinstance(default, tuple) else value


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to all jobs in the catalog."""
    parser = argparse.ArgumentParser(prog="harvestlens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="new folder for the returned rows: CSV if it ends in .csv, otherwise Parquet",
        )
        for parameter, default in _get_job_parameters(job_func).items():
            _add_option(subparser, parameter, default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job. Write its result if ``--save`` is given; otherwise print the first rows."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    job_func = jobs[args.job]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_parameters(job_func).items()
    }
    result_df = job_func(build_session(), args.data_dir, **options)
    if args.save and args.save.endswith(".csv"):
        write_csv(result_df, args.save)
    elif args.save:
        result_df.write.parquet(args.save)
    elif not options.get("show"):
        result_df.show(truncate=False)
