"""Command-line interface for the streaming jobs, the demo data generator, the loader and the predefined jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.functions.clock import DAY_SECS, WINDOW_SECS
from stakewatch.functions.money import EUR_DIVISOR, CurrencyConversion
from stakewatch.operators.detector import (
    DETECTOR_WATERMARK_DELAY_SECS,
    CountryCountMethod,
)
from stakewatch.operators.ingest import load_lines
from stakewatch.plans import catalogue
from stakewatch.session import build_session
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.generator import (
    NUM_PLAYERS,
    SECS_BETWEEN_FILES,
    generate_random_bet_stream,
    generate_random_bets,
)
from stakewatch.sources.json_lines import read_lines, stream_json, write_feed
from stakewatch.streaming.cooldown import COOLDOWN_SECS
from stakewatch.streaming.detector import detector_source_readers, detector_job
from stakewatch.streaming.followup import HOLD_SECS, FollowUpPipeline
from stakewatch.streaming.guard import ClockSkewGuard
from stakewatch.streaming.late import SourceReader, LateDataAudit, Reader
from stakewatch.streaming.monitor import run_available, run_until_stopped
from stakewatch.streaming.recovery import (
    recover_suppressed_alerts,
    recover_report,
    recover_windows,
)
from stakewatch.streaming.replay import SLICE_SETTING
from stakewatch.streaming.report import REPORT_ALLOWANCE_SECS, StagedReport
from stakewatch.streaming.sinks import to_feed

log = logging.getLogger(__name__)

# The stream writers of one pipeline in a streaming job, and the source readers for each of its stages.
_PipelineSpec = tuple[list[DataStreamWriter], dict[str, list[SourceReader]]]


def _build_detector_job(
    bets: DataFrame, read: Reader, state: str, args: argparse.Namespace
) -> _PipelineSpec:
    stages = detector_job(
        bets,
        state,
        args.output and f"{args.output}/alerts",
        allowance_secs=args.detector_wait,
        window_secs=args.window,
        conversion=CurrencyConversion(args.keep_usd, args.eur_divisor),
        countries=(
            CountryCountMethod.ESTIMATED
            if args.estimate_countries
            else CountryCountMethod.EXACT
        ),
    )
    return stages, detector_source_readers(state, args.window, read)


def _build_report_job(
    bets: DataFrame, read: Reader, state: str, args: argparse.Namespace
) -> _PipelineSpec:
    conversion = CurrencyConversion(args.keep_usd, args.eur_divisor)
    report = StagedReport(
        state,
        conversion,
        args.window,
        args.report_wait,
        args.retention,
        args.join_salts,
    )
    return report.job(bets, args.output and f"{args.output}/report"), report.intakes(
        read
    )


def _build_follow_up_job(
    bets: DataFrame, read: Reader, state: str, args: argparse.Namespace
) -> _PipelineSpec:
    pipeline = FollowUpPipeline(
        state,
        args.output,
        args.detector_wait,
        args.cooldown,
        args.hold,
        args.buckets,
        args.hold_salts,
    )
    return pipeline.job(bets), pipeline.intakes(read)


_STREAMING_COMMANDS = {
    "detect": (
        "watch a folder of JSON bets and print suspicious players",
        [_build_detector_job],
    ),
    "report": (
        "watch a folder of JSON bets and print the game report",
        [_build_report_job],
    ),
    "watch": (
        "run the detector and the report side by side",
        [_build_detector_job, _build_report_job],
    ),
    "follow": (
        "watch a folder of JSON bets and keep notifications, the watchlist and payout holds",
        [_build_follow_up_job],
    ),
}


def _run_streaming(spark: SparkSession, args: argparse.Namespace) -> None:
    state = args.state or create_workspace(spark, args.command)
    log.info("state is kept in %s; pass it as --state to resume", state)
    source_options = {
        "maxBytesPerTrigger": str(args.max_batch_bytes),
        "maxFileAge": f"{args.max_file_age}s",
    }
    source_df = stream_json(spark, args.source, origin=True, **source_options)
    guard = ClockSkewGuard(args.max_lead)
    stages = guard.job(source_df, state, f"{state}/ahead")
    source_readers = {}
    for build_job in args.parts:
        job_stages, job_readers = build_job(
            guard.trusted(source_df), guard.read, state, args
        )
        stages += job_stages
        source_readers |= job_readers
    audit = LateDataAudit(source_readers, args.keep_late)
    if args.once:
        run_available(spark, *stages, audit=audit)
    else:
        run_until_stopped(spark, *stages, audit=audit, trigger_secs=args.trigger)


def _recover_detector(spark: SparkSession, args: argparse.Namespace) -> None:
    windows_df = recover_windows(spark, args.state, args.output)
    print(
        f"{windows_df.count()} open windows recovered, {windows_df.filter('size(reasons) > 0').count()} of them alerts"
    )


def _recover_report(spark: SparkSession, args: argparse.Namespace) -> None:
    emitted_df = (
        spark.read.schema("window_start timestamp").parquet(f"{args.emitted}/report")
        if args.emitted
        else None
    )
    recovered_df = recover_report(spark, args.state, args.output, emitted_df)
    print(
        f"{recovered_df.count()} report rows recovered, {recovered_df.filter('was_open').count()} of them from open windows"
    )


def _recover_suppressed(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{recover_suppressed_alerts(spark, args.state, args.output).count()} players have alerts that were never reported"
    )


def _generate_bets(spark: SparkSession, args: argparse.Namespace) -> None:
    generator_options = {"seed": args.seed, "players": args.players}
    if args.per_second:
        # The file sink keeps its metadata log in the output directory, so the checkpoint belongs there too.
        writer = to_feed(
            generate_random_bet_stream(spark, args.per_second, **generator_options),
            args.folder,
            f"{args.folder}/_generator",
        )
        run_until_stopped(spark, writer, trigger_secs=SECS_BETWEEN_FILES)
    else:
        start = (
            args.start if args.start.tzinfo else args.start.replace(tzinfo=timezone.utc)
        )
        write_feed(
            generate_random_bets(spark, args.count, start=start, **generator_options),
            args.folder,
            append=True,
        )


def _load_bets(spark: SparkSession, args: argparse.Namespace) -> None:
    bets, quarantine = load_lines(read_lines(spark, args.source), args.output)
    print(f"{bets.count()} bets loaded, {quarantine.count()} lines quarantined")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.slice:
        spark.conf.set(SLICE_SETTING, args.slice)
    result = catalogue()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_streaming_command(
    subparsers, name: str, description: str, job_builders: list
) -> None:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(action=_run_streaming, parts=job_builders)
    add_arg = parser.add_argument
    secs_kwargs = {"type": int, "metavar": "SECS"}
    add_arg("source", help="folder or pattern in which JSON-lines files land")
    add_arg(
        "--state",
        help="folder for checkpoints and staging; the same folder resumes (default: a new one)",
    )
    add_arg(
        "--output",
        required=_build_follow_up_job in job_builders,
        help="keep every row as Parquet under this folder",
    )
    add_arg(
        "--keep-late",
        metavar="FOLDER",
        help="keep the rows that each stage drops as late under this folder",
    )
    add_arg(
        "--max-lead",
        **secs_kwargs,
        help="set bets aside in STATE/ahead if dated more than this after their file landed",
    )
    add_arg("--once", action="store_true", help="take in what has landed, then stop")
    add_arg(
        "--trigger",
        **secs_kwargs,
        default=2,
        help="least time between batches (default: %(default)s)",
    )
    add_arg(
        "--max-batch-bytes",
        type=int,
        default=4 << 30,
        help="bound on a batch's input (default: %(default)s)",
    )
    add_arg(
        "--max-file-age",
        **secs_kwargs,
        default=7 * DAY_SECS,
        help="skip files this much older than the newest (a week)",
    )
    watermark_kwargs = {
        **secs_kwargs,
        "help": "event time to wait for late bets (default: %(default)s)",
    }
    if _build_detector_job in job_builders or _build_report_job in job_builders:
        add_arg(
            "--window",
            **secs_kwargs,
            default=WINDOW_SECS,
            help="window length (default: %(default)s)",
        )
        add_arg(
            "--keep-usd",
            action="store_true",
            help="count USD amounts as well as EUR amounts",
        )
        add_arg(
            "--eur-divisor",
            type=float,
            default=EUR_DIVISOR,
            help="EUR over this is USD (default: %(default)s)",
        )
    if _build_detector_job in job_builders or _build_follow_up_job in job_builders:
        add_arg(
            "--detector-wait", default=DETECTOR_WATERMARK_DELAY_SECS, **watermark_kwargs
        )
    if _build_detector_job in job_builders:
        add_arg(
            "--estimate-countries",
            action="store_true",
            help="count countries with a fixed-size sketch",
        )
    if _build_report_job in job_builders:
        add_arg("--report-wait", default=REPORT_ALLOWANCE_SECS, **watermark_kwargs)
        add_arg(
            "--retention",
            **secs_kwargs,
            help="how long staged files stay listed (default: for ever)",
        )
        add_arg(
            "--join-salts",
            type=int,
            metavar="N",
            help="keys per window in the join; fixed by the first start",
        )
    if _build_follow_up_job in job_builders:
        add_arg(
            "--cooldown",
            **secs_kwargs,
            default=COOLDOWN_SECS,
            help="quiet after a notification (default: %(default)s)",
        )
        add_arg(
            "--buckets",
            type=int,
            metavar="N",
            help="groups of players in the cooldown; fixed by the first start",
        )
        add_arg(
            "--hold",
            **secs_kwargs,
            default=HOLD_SECS,
            help="how long an alert holds payouts (default: %(default)s)",
        )
        add_arg(
            "--hold-salts",
            type=int,
            metavar="N",
            help="keys per player in the holds; fixed by the first start",
        )


def _add_recovery_command(
    subparsers, name: str, description: str, action: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(action=action)
    parser.add_argument("state", help="the job's --state folder, which is only read")
    parser.add_argument("output")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stakewatch", description="Fraud detection and game reports over bets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (description, job_builders) in _STREAMING_COMMANDS.items():
        _add_streaming_command(subparsers, name, description, job_builders)

    _add_recovery_command(
        subparsers,
        "recover",
        "store the windows that a stopped detector still holds open",
        _recover_detector,
    )
    _add_recovery_command(
        subparsers,
        "recover-withheld",
        "store what a stopped cooldown has never reported",
        _recover_suppressed,
    )
    recover_report_parser = _add_recovery_command(
        subparsers,
        "recover-report",
        "store the rows that a stopped report owes",
        _recover_report,
    )
    recover_report_parser.add_argument(
        "--emitted",
        metavar="FOLDER",
        help="the report's --output; adds closed windows that it lacks",
    )

    generate_parser = subparsers.add_parser(
        "generate", help="add random bets to a folder, in the feed's format"
    )
    generate_parser.set_defaults(action=_generate_bets)
    generate_parser.add_argument("folder")
    volume_group = generate_parser.add_mutually_exclusive_group()
    volume_group.add_argument(
        "--count",
        type=int,
        default=400,
        help="write this many at once (default: %(default)s)",
    )
    volume_group.add_argument(
        "--per-second",
        type=int,
        help="keep writing at this rate; needs a folder of its own",
    )
    generate_parser.add_argument("--players", type=int, default=NUM_PLAYERS)
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="first bet (default: now)",
    )

    load_parser = subparsers.add_parser(
        "load", help="load a landing folder into a typed table and a quarantine"
    )
    load_parser.set_defaults(action=_load_bets)
    load_parser.add_argument("source")
    load_parser.add_argument("output")

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of Parquet tables"
    )
    run_parser.set_defaults(action=_run_query)
    run_parser.add_argument(
        "job", choices=catalogue(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print its first rows)",
    )
    run_parser.add_argument(
        "--slice",
        type=int,
        metavar="SECS",
        help="event time per micro-batch of a replayed stream",
    )

    subparsers.add_parser("list", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in catalogue().items():
            print(f"{name:36}{query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stakewatch").setLevel(logging.INFO)
    try:
        args.action(build_session(f"stakewatch-{args.command}"), args)
    except KeyboardInterrupt:
        log.info("stopped")
