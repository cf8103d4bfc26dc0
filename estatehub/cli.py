"""Run the hub's jobs from a shell or with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from estatehub.delivery.sending import HttpSender
from estatehub.jobs import all_jobs
from estatehub.plans import catalog
from estatehub.plans.hub import SHARED_ENTITIES, Hub
from estatehub.quality import golden
from estatehub.quality.feeds import FeedComparison
from estatehub.session import start
from estatehub.settings import SECRET_ENV_VAR, Database, Settings
from estatehub.sources.configured import SourceTable
from estatehub.storage.store import Store

# Job arguments passed as a JSON list of objects, and the class each object deserializes to.
_CONFIG_CLASSES = {"tables": SourceTable, "comparisons": FeedComparison}


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is a string or a JSON list, object or boolean."""
    name, _, value = text.partition("=")
    is_json = value.startswith(("[", "{")) or value in ("true", "false")
    return name, json.loads(value) if is_json else value


def _load_databases(path: str) -> dict[str, Database]:
    return {
        name: Database(**entry)
        for name, entry in json.loads(Path(path).read_text()).items()
    }


def _load_sender(path: str) -> HttpSender:
    return HttpSender(**json.loads(Path(path).read_text()))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder with the landed inputs")
    common.add_argument(
        "--store", help="folder for the hub's state and output; default: a new one"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, help="day for active leases"
    )

    parser = argparse.ArgumentParser(prog="estatehub", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    commands.add_parser("feeds", help="list each feed's destinations").set_defaults(
        command=_cmd_feeds
    )

    run_parser = commands.add_parser("run", parents=[common], help="run one job")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name that 'list' shows"
    )
    repeatable = {"action": "append", "default": []}
    key_value = {"type": _parse_option, "metavar": "NAME=VALUE", **repeatable}
    run_parser.add_argument("--set", **key_value, help="an argument of the job itself")
    run_parser.add_argument(
        "--input-path", **key_value, help="an input that lies outside the input folder"
    )
    run_parser.add_argument(
        "--pause", **repeatable, metavar="SYSTEM", help="send this system nothing"
    )
    run_parser.add_argument(
        "--databases",
        type=_load_databases,
        default={},
        help="JSON file of JDBC targets",
    )
    run_parser.add_argument(
        "--http", type=_load_sender, help="JSON file of endpoints for a delivery job"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    run_parser.add_argument(
        "--trigger-interval", help='keep streams running, such as "10 seconds"'
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    run_parser.set_defaults(command=_cmd_run)

    golden_parser = commands.add_parser(
        "golden", parents=[common], help="compare feeds with golden files"
    )
    golden_parser.add_argument(
        "--expected", required=True, help="folder with the golden files"
    )
    golden_parser.add_argument(
        "--feed", action="append", choices=catalog.FEEDS, metavar="FEED"
    )
    golden_parser.add_argument(
        "--draft", action="store_true", help="write the missing files instead"
    )
    golden_parser.set_defaults(command=_cmd_golden)

    unused_parser = commands.add_parser(
        "unused", help="list data folders that only old versions need"
    )
    unused_parser.add_argument("--store", required=True)
    unused_parser.add_argument("--keep-versions", type=int, default=10)
    unused_parser.set_defaults(command=_cmd_unused)
    return parser


def _cmd_list(_args: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_feeds(_args: argparse.Namespace) -> int:
    for name, feed in sorted(catalog.FEEDS.items()):
        for destination in feed.destinations:
            kind = type(destination).__name__.lower()
            print(
                f"{name:27}{kind} {destination.system}/{destination.name} by {', '.join(destination.key)}"
            )
    return 0


def _cmd_run(args: argparse.Namespace) -> int:
    settings = Settings(
        store_dir=args.store,
        input_paths=dict(args.input_path),
        as_of=args.as_of,
        paused=frozenset(args.pause),
        databases=args.databases,
        files_per_batch=args.files_per_batch,
        trigger_interval=args.trigger_interval,
    )
    job_kwargs = dict(args.set) | ({"sender": args.http} if args.http else {})
    for name in job_kwargs.keys() & _CONFIG_CLASSES:
        job_kwargs[name] = [
            _CONFIG_CLASSES[name](**entry) for entry in job_kwargs[name]
        ]
    result = all_jobs()[args.job](start(args.job), args.input, settings, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def _cmd_golden(args: argparse.Namespace) -> int:
    settings = Settings(store_dir=args.store, as_of=args.as_of)
    hub = Hub(start("golden"), args.input, settings, reuse=SHARED_ENTITIES)
    feeds = catalog.select(args.feed)
    if args.draft:
        golden.draft_golden_files(hub, feeds, args.expected)
        return 0
    statuses = dict(
        golden.check_golden_files(hub, feeds, args.expected)
        .select("feed", "status")
        .collect()
    )
    for feed, status in sorted(statuses.items()):
        print(f"{status:8}{feed}")
    return int(set(statuses.values()) != {"PASS"})


def _cmd_unused(args: argparse.Namespace) -> int:
    for folder in Store(start("unused"), args.store).unused_folders(args.keep_versions):
        print(folder.path)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "as_of" in args:
        if args.store and not (args.as_of and os.environ.get(SECRET_ENV_VAR)):
            parser.error(f"a lasting --store needs --as-of and {SECRET_ENV_VAR}")
        args.as_of = args.as_of or Settings.as_of
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("estatehub").setLevel(logging.INFO)
    return args.command(args)
