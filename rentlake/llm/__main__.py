"""Command-line interface for running a corpus job and writing its output as Parquet."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from rentlake.llm.jobs import JOBS
from rentlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    job(build_session(), source, **options).write.parquet(output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rentlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.set_defaults(job=job)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job parameter.

    Secrets are read from a file because command-line arguments are visible to other users on the same machine.
    """
    flag = f"--{name.replace('_', '-')}"
    if name == "secret":
        parser.add_argument(
            "--secret-file",
            dest=name,
            metavar="FILE",
            type=_read_secret,
            help="holds the secret",
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _read_secret(path: str) -> str:
    if not Path(path).is_file() or not (
        secret := Path(path).read_text("utf-8").strip()
    ):
        raise argparse.ArgumentTypeError(f"{path} is missing or empty.")
    return secret


if __name__ == "__main__":
    main()
