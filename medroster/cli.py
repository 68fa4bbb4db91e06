"""Command-line interface: `build` and `follow` run the full pipeline, `run` runs one named job."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone

from medroster.catalog import Job, find_jobs
from medroster.plans.build import (
    TABLE_DEPENDENCIES,
    STAGES,
    Build,
    ReleaseBuild,
    ReleaseRejected,
    StageNotReady,
)
from medroster.session import build_session
from medroster.sources.feeds import FeedError
from medroster.sources.json_lines import stream_lines
from medroster.sources.storage import cleanup_materialized, overwrite
from medroster.streaming.build import LiveBuild
from medroster.streaming.mastering import BUCKETS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("medroster").setLevel(logging.INFO)
    try:
        if args.command == "jobs":
            for name, job in jobs.items():
                print(f"{name:28}{_get_job_summary(job)}")
        elif args.command == "build":
            if args.stage == "bronze" and not (args.registry or args.encounters):
                parser.error("the bronze stage needs --registry or --encounters")
            _handle_build(args)
        elif args.command == "follow":
            _handle_follow(args)
        else:
            _run_job(jobs[args.job], args)
    except (FeedError, ReleaseRejected, StageNotReady) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    return 0


def _handle_build(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    paths = (args.registry, args.encounters, args.work, args.output)
    settings = (
        args.build_id,
        args.ingest_date.isoformat(),
        dict(args.table),
        args.lineage,
    )
    build_cls = ReleaseBuild if args.release or args.stage == "publish" else Build
    build = build_cls(spark, *paths, *settings)
    if args.stage == "publish":
        build.publish()
    elif args.stage:
        build.run_stage(args.stage)
    else:
        build.report(reused=build.run()).show(truncate=False)


def _handle_follow(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    job = LiveBuild(spark, args.work, args.buckets)
    streams = [
        stream_lines(spark, feed_dir) for feed_dir in (args.registry, args.encounters)
    ]
    job.start(*streams, every=args.every).awaitTermination()
    (overwrite(job.result(), args.save) if args.save else job.result()).show()


def _run_job(job: Job, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    spark = build_session(args.master)
    try:
        result = job(spark, args.data, **options)
        (overwrite(result, args.save) if args.save else result).show()
    finally:
        cleanup_materialized(spark)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="medroster",
        description="Master healthcare providers and practice sites on Spark.",
        epilog="Arguments can also be read from a settings file, one per line: @FILE",
        fromfile_prefix_chars="@",
    )
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    def add_feed_command(
        name: str, help_text: str, required: bool
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, parents=[common], help=help_text)
        for option, source in (
            ("--registry", "registry"),
            ("--encounters", "patient system"),
        ):
            command.add_argument(
                option, required=required, help=f"the {source}'s JSON-lines files"
            )
        return command

    build = add_feed_command(
        "build", "load the given feeds and rebuild what depends on them", False
    )
    build.add_argument(
        "--work", required=True, help="folder for bronze, quarantine and silver"
    )
    build.add_argument("--output", required=True, help="folder for gold")
    build.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_path,
        metavar="NAME=PATH",
        help="keep this table elsewhere; may be repeated",
    )
    build.add_argument(
        "--stage", choices=[*STAGES, "publish"], help="run only this stage"
    )
    build.add_argument(
        "--release", action="store_true", help="publish gold as a checked release"
    )
    build.add_argument(
        "--lineage", action="store_true", help="add lineage and audit columns"
    )
    build.add_argument(
        "--build-id",
        default=uuid.uuid4().hex,
        help="give a stopped build's id to resume it",
    )
    build.add_argument(
        "--ingest-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="the day that bronze rows are dated with; default: today in UTC",
    )

    follow = add_feed_command("follow", "update the view from new files", True)
    follow.add_argument(
        "--work", required=True, help="folder for the tables and the checkpoint"
    )
    follow.add_argument(
        "--buckets", type=int, default=BUCKETS, help="hash buckets per table"
    )
    mode = follow.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    mode.add_argument(
        "--save", help="once caught up, also store the view as this Parquet table"
    )

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    job_parsers = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = job_parsers.add_parser(
            name, parents=[common], description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the <table>.parquet inputs"
        )
        job_parser.add_argument(
            "--save", help="also store the returned rows as this Parquet table"
        )
        for option, default in _get_job_options(job).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                type=str if default is None else type(default),
                help=f"default: {default or 'a fresh folder under spark.checkpoint.dir'}",
            )
    return parser


def _parse_table_path(setting: str) -> tuple[str, str]:
    name, _, path = setting.partition("=")
    if name not in TABLE_DEPENDENCIES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with one of {', '.join(TABLE_DEPENDENCIES)}"
        )
    return name, path


def _get_job_options(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
