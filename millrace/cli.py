"""Command-line interface for running a job, a configured flow or a plant's components."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from millrace import config, jobs
from millrace.jobs.anonymization import resolve_noise_seed
from millrace.jobs.plant import PLANT
from millrace.plans.flow import Flow, StepFailed
from millrace.plans.mesh import Mesh
from millrace.session import build_session
from millrace.sinks import webhook
from millrace.sinks.points import point_store
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Workspace
from millrace.streaming.components import run_available_now, run_continuously


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (config.ConfigError, StepFailed) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `millrace.jobs` whose only required parameters are `spark` and `data_dir`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_available_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    available_jobs = get_available_jobs()
    job = available_jobs[config.validate_choice(arguments.name, available_jobs, "job")]
    optional_params = list(inspect.signature(job).parameters)[2:]
    overrides = _read_json(arguments.config) if arguments.config else {}
    options = {
        config.validate_choice(name, optional_params, "option"): value
        for name, value in overrides.items()
    }
    workspace = _build_workspace(arguments)
    if "out_dir" in optional_params:
        options["out_dir"] = workspace.root
    result_table = workspace.table(f"{arguments.name}_result")
    result_table.write(
        job(workspace.spark, arguments.data_dir, **options),
        Load("job", uuid.uuid4().hex, complete=True),
    )
    result_table.read().show()


def _run_flow(arguments: argparse.Namespace) -> None:
    flow = Flow.from_config(_read_json(arguments.config))
    workspace = _build_workspace(arguments)
    if arguments.every:
        run_continuously(
            workspace, arguments.every, flow.component(workspace, arguments.data_dir)
        )
    elif arguments.stream:
        run_available_now(workspace, flow.component(workspace, arguments.data_dir))
    else:
        flow.run_stored(workspace, arguments.data_dir)


def _run_mesh(arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(arguments)
    settings = _read_json(arguments.config) if arguments.config else PLANT
    mesh = Mesh.from_config(
        settings, workspace, arguments.data_dir, resolve_noise_seed(workspace.spark)
    )
    mesh.run(arguments.only, arguments.every)


def _compact(arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(arguments)
    for table in (
        point_store(workspace),
        workspace.quarantine(),
        workspace.table(webhook.DELIVERY_LOG_TABLE),
    ):
        table.compact()


def _retry(arguments: argparse.Namespace) -> None:
    sender_factory = webhook.sender_from_config(
        {"folder": arguments.folder} if arguments.folder else {"url": arguments.url}
    )
    workspace = _build_workspace(arguments)
    writers = sorted(
        {load.writer for load in workspace.table(webhook.DELIVERY_LOG_TABLE).loads()}
    )
    writer = config.validate_choice(arguments.writer, writers, "writer")
    webhook.retry_failed(workspace, writer, sender_factory(workspace.root)).groupBy(
        "delivered"
    ).count().show()


def _read_json(path: Path) -> config.Settings:
    try:
        settings = json.loads(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise config.ConfigError(f"cannot read {path}: {error}") from error
    config.require_keys(settings)
    return settings


def _build_workspace(arguments: argparse.Namespace) -> Workspace:
    brokers = getattr(arguments, "kafka", None)
    partitions = getattr(arguments, "kafka_partitions", None)
    return Workspace(
        build_session(),
        arguments.out_dir,
        brokers and {"kafka.bootstrap.servers": brokers},
        partitions,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(run=_list_jobs)

    job_parser = subparsers.add_parser("job", help="run one job and store its result")
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--config",
        type=Path,
        help="a JSON file with values for the job's optional arguments",
    )
    job_parser.set_defaults(run=_run_job)

    flow_parser = subparsers.add_parser("flow", help="run a configured flow")
    flow_parser.add_argument("config", type=Path, help="the flow as a JSON file")
    flow_parser.add_argument(
        "--stream",
        action="store_true",
        help="process only what has landed since the last run",
    )
    flow_parser.set_defaults(run=_run_flow)

    mesh_parser = subparsers.add_parser(
        "mesh", help="run components that are wired by topics"
    )
    mesh_parser.add_argument(
        "--config",
        type=Path,
        help="the mesh as a JSON file, instead of the example plant",
    )
    mesh_parser.add_argument(
        "--only",
        action="append",
        metavar="COMPONENT",
        help="run just this component; may be repeated",
    )
    mesh_parser.add_argument(
        "--kafka-partitions",
        type=int,
        metavar="N",
        help="how many partitions of each topic to write",
    )
    mesh_parser.set_defaults(run=_run_mesh)

    compact_parser = subparsers.add_parser(
        "compact", help="fold the point store, quarantine and delivery log while idle"
    )
    compact_parser.add_argument("out_dir", help="the workspace")
    compact_parser.set_defaults(run=_compact)

    retry_parser = subparsers.add_parser(
        "retry", help="post the webhook deliveries that have failed once more"
    )
    retry_parser.add_argument("out_dir", help="the workspace")
    retry_parser.add_argument(
        "--writer",
        default="webhook",
        help="the component or step that made the deliveries",
    )
    receiver_group = retry_parser.add_mutually_exclusive_group(required=True)
    receiver_group.add_argument("--url", help="the receiver")
    receiver_group.add_argument(
        "--folder", help="hand them over in this folder of the workspace instead"
    )
    retry_parser.set_defaults(run=_retry)

    for subparser in (job_parser, flow_parser, mesh_parser):
        subparser.add_argument("data_dir", help="the landing area")
        subparser.add_argument(
            "out_dir", help="the workspace; use the same one again to resume"
        )
    for subparser in (flow_parser, mesh_parser):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example every '30 seconds'",
        )
        subparser.add_argument(
            "--kafka",
            metavar="BROKERS",
            help="keep topics in Kafka instead of the workspace",
        )
    return parser
