"""The command line: `python -m lintel JOB DATA_DIR [--out OUT_DIR] [--set NAME=VALUE]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from lintel.plans import (
    batches,
    distributions,
    encoding,
    explaining,
    features,
    files,
    filling,
    folding,
    models,
    pricing,
    profiling,
    segments,
    streams,
    study,
    tables,
    tuning,
)
from lintel.session import get_session
from lintel.storage import Folder

JOB_MODULES = (
    study,
    pricing,
    batches,
    files,
    tables,
    profiling,
    distributions,
    filling,
    encoding,
    features,
    folding,
    models,
    explaining,
    tuning,
    segments,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """All jobs by name: the public functions of `(spark, data_dir)` in the job modules."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def resolve_job_options(
    job: Callable[..., DataFrame], given: Mapping[str, Any]
) -> dict[str, Any]:
    """The job's optional arguments, with the given values wherever their names occur.

    A name is that of an argument, or of a field at any depth of the settings that the job takes.
    """
    used = set()

    def changed(name: str | None, value: Any) -> Any:
        if name in given:
            used.add(name)
            return given[name]
        if is_dataclass(value):
            return replace(
                value, **{key: changed(key, it) for key, it in vars(value).items()}
            )
        if isinstance(value, Mapping):
            return {key: changed(None, it) for key, it in value.items()}
        return value

    parameters = list(inspect.signature(job).parameters.values())[2:]
    options = {it.name: changed(it.name, it.default) for it in parameters}
    if unknown := sorted(set(given) - used):
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown)}")
    return options


def _setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and show the start of its result, which is also stored if `--out` is given."""
    known = jobs()
    listing = "\n".join(
        f"  {name:<27}{job.__doc__.splitlines()[0]}" for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        prog="lintel",
        description="Run a job of the home price study.",
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=known, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--out", metavar="OUT_DIR", help="the folder for the job's outputs and result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a setting of the job, such as n_trees=300 or cutoffs=[50,100], in JSON or as text",
    )
    options = parser.parse_args(arguments)
    job = known[options.job]
    try:
        chosen = resolve_job_options(job, dict(options.set))
    except ValueError as problem:
        parser.error(str(problem))
    if options.out and "out_dir" in chosen:
        chosen["out_dir"] = options.out

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    spark = get_session(options.master)
    result = job(spark, options.data_dir, **chosen)
    if options.out:
        result = Folder(spark, options.out).write_table(f"{options.job}_result", result)
    result.show()
