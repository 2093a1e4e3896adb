"""Run a query plan, batch job, streaming job or SQL script from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import pkgutil
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import import_module
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thermolake import batch_jobs, plans, streaming
from thermolake.batch_jobs import BatchJob
from thermolake.folders import Folder
from thermolake.session import create_session_builder
from thermolake.sources.live import resolve_source
from thermolake.streaming.job import StreamJob
from thermolake.streaming.sql_script import SqlScript


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans, keyed by function name."""
    return {
        name: plan
        for name, plan in _iter_public_definitions(
            _iter_modules(plans), inspect.isfunction
        )
        if list(inspect.signature(plan).parameters) == ["spark", "data_dir"]
    }


def all_batch_jobs() -> dict[str, type[BatchJob]]:
    """Return all batch jobs, keyed by kebab-case class name."""
    return _discover_jobs([batch_jobs], BatchJob)


def all_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all streaming jobs, keyed by kebab-case class name."""
    return _discover_jobs(_iter_modules(streaming), StreamJob)


def main(argv: Sequence[str] | None = None) -> None:
    request = _build_parser().parse_args(argv)
    builder = create_session_builder(f"thermolake {request.name}", state_on_disk=True)
    request.command(SparkSession.getActiveSession() or builder.getOrCreate(), request)


def _run_plan(spark: SparkSession, request: argparse.Namespace) -> None:
    """Run a plan on a directory of stored tables."""
    result = request.chosen(spark, request.data_dir)
    if request.output:
        result.write.parquet(request.output)
    else:
        result.show(truncate=False)


def _run_batch_job(spark: SparkSession, request: argparse.Namespace) -> None:
    """Run a batch job to update its tables."""
    job = request.chosen(Folder(spark, request.output), **_get_option_values(request))
    job.run(spark.read.schema(job.feed.schema).parquet(request.source))
    if request.show:
        job.result().show(truncate=False)


def _run_stream_job(spark: SparkSession, request: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    source = resolve_source(spark, request.source)
    job = request.chosen(
        spark, source, request.output, request.progress, **_get_option_values(request)
    )
    if request.every:
        job.serve(request.every, restarts=request.restarts)
    else:
        job.run(final=request.final, restarts=request.restarts)
    if request.show:
        for sink_name in job.sinks:
            print(sink_name)
            job.read(sink_name).show(truncate=False)


def _run_script(spark: SparkSession, request: argparse.Namespace) -> None:
    """Start or resume the INSERT statements of a SQL script."""
    script = SqlScript(
        spark, Path(request.name).read_text(encoding="utf-8"), request.progress
    )
    if request.every:
        script.serve(request.every, request.restarts)
    else:
        script.run(request.restarts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        command_name: str,
        handler: Callable,
        targets: Mapping[str, Any],
        add_arguments: Callable,
    ) -> None:
        command_parser = subparsers.add_parser(
            command_name, help=_get_doc_summary(handler)
        )
        target_parsers = command_parser.add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        for name, target in sorted(targets.items()):
            subparser = target_parsers.add_parser(
                name, help=_get_doc_summary(target), description=inspect.getdoc(target)
            )
            subparser.set_defaults(command=handler, chosen=target)
            add_arguments(subparser)

    add_command("plan", _run_plan, all_plans(), _add_plan_arguments)
    add_command("batch", _run_batch_job, all_batch_jobs(), _add_job_arguments)
    add_command("stream", _run_stream_job, all_stream_jobs(), _add_stream_arguments)

    sql_parser = subparsers.add_parser("sql", help=_get_doc_summary(_run_script))
    sql_parser.set_defaults(command=_run_script)
    sql_parser.add_argument(
        "name", metavar="script", help="the file that holds the script"
    )
    _add_progress_arguments(sql_parser, sql_parser)
    return parser


def _add_plan_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="where the input is, such as a folder or a pattern"
    )
    parser.add_argument("output", help="the folder for the outputs")
    parser.add_argument(
        "--show", action="store_true", help="show some of the output afterwards"
    )
    for option in _get_job_options(parser.get_default("chosen")):
        required = option.default is dataclasses.MISSING
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=str if option.type.startswith("str") else json.loads,
            required=required,
            default=option.default,
            help=None if required else f"default: {json.dumps(option.default)}",
        )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    _add_job_arguments(parser)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--final", action="store_true", help="end the input with what has arrived"
    )
    _add_progress_arguments(parser, mode_group)


def _add_progress_arguments(parser: argparse.ArgumentParser, mode_group: Any) -> None:
    parser.add_argument("progress", help="the folder for the checkpoint and the state")
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in --every '1 minute'"
    )
    parser.add_argument(
        "--restarts", type=int, default=0, help="how often to resume on failure"
    )


def _get_job_options(job_class: type) -> list[dataclasses.Field]:
    fields = dataclasses.fields(job_class)
    return [option for option in fields if option.kw_only and option.name != "sinks"]


def _get_option_values(request: argparse.Namespace) -> dict[str, Any]:
    return {
        option.name: getattr(request, option.name)
        for option in _get_job_options(request.chosen)
    }


def _discover_jobs(modules: Iterable[ModuleType], base_class: type) -> dict[str, type]:
    return {
        re.sub(r"\B(?=[A-Z])", "-", name).lower(): job_class
        for name, job_class in _iter_public_definitions(modules, inspect.isclass)
        if issubclass(job_class, base_class) and not inspect.isabstract(job_class)
    }


def _iter_modules(package: ModuleType) -> Iterator[ModuleType]:
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        yield import_module(module.name)


def _iter_public_definitions(
    modules: Iterable[ModuleType], predicate: Callable
) -> Iterator[tuple[str, Any]]:
    """Yield ``(name, value)`` for public members matching ``predicate``, excluding imported ones."""
    for module in modules:
        for name, value in inspect.getmembers(module, predicate):
            if value.__module__ == module.__name__ and not name.startswith("_"):
                yield name, value


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
