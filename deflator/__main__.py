"""Run one job over a folder of input tables and write its result as Parquet.

    python -m deflator <job> <tables_dir> <output_dir> [--<parameter> <value> ...]
    python -m deflator --list

Parameters are those of the job's function, for instance ``--anchor 2025-04-01``,
``--run-time 2026-01-31T12:00:00``, ``--out-dir /data/runs`` or ``--save-csv no``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import types
import typing
from collections.abc import Callable

from pyspark.sql import SparkSession

from deflator.plans.registry import JOBS


def _yes_or_no(text: str) -> bool:
    if text not in ("yes", "no"):
        raise argparse.ArgumentTypeError("must be yes or no")
    return text == "yes"


READERS: dict[type, Callable] = {
    str: str, int: int, bool: _yes_or_no, dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat,
    dt.timedelta: lambda days: dt.timedelta(days=float(days)),
}


def job_parser(name: str) -> argparse.ArgumentParser:
    """A parser of the job's own parameters; those without a default must be given."""
    parser = argparse.ArgumentParser(prog=f"deflator {name}", description=JOBS[name].__doc__)
    hints = typing.get_type_hints(JOBS[name])
    for parameter in list(inspect.signature(JOBS[name]).parameters.values())[2:]:
        kind = hints[parameter.name]
        kinds = typing.get_args(kind) if isinstance(kind, types.UnionType) else (kind,)
        reader = next((READERS[k] for k in kinds if k in READERS), None)
        if reader:
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument("--" + parameter.name.replace("_", "-"), type=reader, required=required,
                                default=argparse.SUPPRESS)
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deflator", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args, own = parser.parse_known_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return
    if not (args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    parameters = vars(job_parser(args.job).parse_args(own))
    spark = SparkSession.builder.appName(f"deflator-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir, **parameters).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
