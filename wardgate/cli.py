"""Command-line interface: ``python -m wardgate JOB --input-dir FOLDER``. Job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from wardgate.jobs import JOBS
from wardgate.session import build_session

DESCRIPTION = "Validate, load, change and read clinic tables."

Jobs = Mapping[str, Callable]

_PARSERS: dict[object, Callable[[str], object]] = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_PARSERS.get(parameter.annotation, str),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )
    subparser.add_argument(
        "--result-dir",
        help="a new folder for the result as Parquet; otherwise its start is printed",
    )


def build_parser(
    jobs: Jobs = JOBS, program: str = "wardgate", purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.partition("\n")[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, **parser_kwargs: str
) -> None:
    """Run the selected job, then write its result as Parquet or print the first rows."""
    options = vars(build_parser(jobs, **parser_kwargs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardgate").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)
