"""Command-line interface: ``python -m millrace JOB``, with one option per job parameter."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import plans, streaming
from millrace.session import build_session
from millrace.sinks.exports import FORMAT_OPTIONS, get_write_options
from millrace.sinks.stores import ConnectorStore, Store
from millrace.workspace import Workspace

log = logging.getLogger("millrace")

Job = Callable[..., DataFrame]

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict: json.loads,
}


def discover_jobs() -> dict[str, Job]:
    """Return the jobs that each business domain package exports in ``__all__``, keyed by name."""
    domains = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if module_info.ispkg
    ]
    return {
        name: getattr(domain, name) for domain in domains for name in domain.__all__
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``discover_jobs()``."""
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Run a millrace job. @FILE reads more arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in ``argv`` and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output, file_format = (
        options.pop(name) for name in ("_job", "output", "output_format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = _run_job(job, build_session(f"millrace {job.__name__}"), options)
        if output:
            result.write.save(
                output, file_format, "errorifexists", **get_write_options(file_format)
            )
        else:
            result.show()
    except Exception:
        log.exception("%s failed", job.__name__)
        return 1
    return 0


def _run_job(job: Job, spark: SparkSession, options: dict) -> DataFrame:
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark
    if "workspace" in options:
        root = options["workspace"] or Workspace.fresh(spark).root
        options["workspace"] = Workspace(spark, root, options.pop("database"))
        log.info("working in %s", options["workspace"].root)
    return job(**options)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(_job=job)
    for parameter in inspect.signature(job).parameters.values():
        required = parameter.default is parameter.empty
        if parameter.name == "data_dir":
            parser.add_argument(
                "--data", dest="data_dir", required=True, help="the input tables"
            )
        elif parameter.name == "workspace":
            parser.add_argument(
                "--workspace",
                required=required,
                help="folder for the job's tables and progress",
            )
            parser.add_argument(
                "--database", help="catalog database for the job's named tables"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            flag_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            parser.add_argument(flag, **flag_kwargs, **_get_argparse_kwargs(parameter))
    parser.add_argument(
        "--output", help="write the result to this new folder instead of showing"
    )
    parser.add_argument("--output-format", choices=FORMAT_OPTIONS, default="parquet")


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs that parse a parameter based on its type annotation."""
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    param_type = ConnectorStore if param_type is Store else param_type
    if param_type is bool:
        return {"action": "store_true"}
    if dataclasses.is_dataclass(param_type):

        def settings(text: str):
            return param_type(**json.loads(text))

        field_names = ", ".join(field.name for field in dataclasses.fields(param_type))
        return {"type": settings, "help": f"JSON of {field_names}"}
    return {
        "type": _CONVERTERS.get(param_type, param_type),
        "help": "default: %(default)s",
    }
