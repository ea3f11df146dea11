"""Command line.

Batch jobs over a data folder:

    python -m murmur <job> <data_dir> [--out PATH] [--show N]
    python -m murmur --list

Standing streams over a landing folder (``counts`` prints to the console or writes
files; ``sentiment`` writes one document per closed window). Store flags follow the
launch conventions (``--mongo-db``, ``--mongo-collection``/``--mongoCollection``,
``--mongoConnstr``/``--mongoConnStr``, ``--mongo-host``, ``--mongo-port``,
``--mongo-username``/``--mongo-user``, ``--mongo-pass``) and are checked before any
query starts; their values are never printed:

    python -m murmur stream counts --landing DIR --heartbeats DIR --checkpoint DIR [--out DIR]
    python -m murmur stream sentiment --landing DIR --heartbeats DIR --checkpoint DIR \\
        --lexicon PATH --mongo-db results --mongo-collection windows --mongoConnstr file:/data/store

Raw JSON lines, one message a line in files whose path names their UTC hour (``hour=2026-03-02T05``), land as the feed table:

    python -m murmur stream raw --landing DIR --checkpoint DIR --out DIR

With ``--reports DIR`` the counts and sentiment streams file a progress report for each batch (:mod:`murmur.streaming.reports`).

Windows close when later messages or a heartbeat arrive. After landing all messages that have arrived, say so:

    python -m murmur heartbeat DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from murmur.plans.catalog import JOBS


def run_batch(argv: list[str]) -> None:
    from murmur.session import build_session

    parser = argparse.ArgumentParser(prog="murmur")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


def run_stream(argv: list[str]) -> int:
    from murmur.plans.launch import store_options_from_argv

    parser = argparse.ArgumentParser(prog="murmur stream")
    parser.add_argument("job", choices=["counts", "sentiment", "raw"])
    parser.add_argument("--landing", required=True)
    parser.add_argument("--heartbeats")
    parser.add_argument("--reports", help="counts and sentiment: file a progress report for each batch here")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--out", help="counts: write files here instead of printing; raw: the feed table")
    parser.add_argument("--lexicon", help="sentiment: the word list (Parquet, term and weight)")
    parser.add_argument("--model", help="sentiment: the folder of a Python model that labels sentences instead of the word list")
    parser.add_argument("--connector", help="sentiment: the Spark data source that writes to the store, if it is no folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--delay", default="2 minutes", help="how far files and heartbeats may land out of arrival order")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args, rest = parser.parse_known_args(argv)
    if args.job == "raw" and not args.out:
        parser.error("raw needs --out")
    if args.job != "raw" and not args.heartbeats:
        parser.error(f"{args.job} needs --heartbeats")
    options = None
    if args.job == "sentiment":
        options = store_options_from_argv(rest)
        problem = options.problem()
        if problem:
            print(f"launch rejected: {problem}", file=sys.stderr)
            return 2
    from murmur.functions.lexicon import Lexicon
    from murmur.session import build_session
    from murmur.streaming import rolling as RS

    spark = build_session(args.master)
    name = None
    if args.reports:
        from murmur.streaming.reports import ReportFiles

        name = f"rolling_{args.job}"
        spark.streams.addListener(ReportFiles(spark, args.reports))
    if args.job == "raw":
        from murmur.streaming.raw import start_raw_landing

        query = start_raw_landing(spark, args.landing, args.out, args.checkpoint, available_now=args.once)
    elif args.job == "counts":
        query = RS.start_rolling_counts(
            spark, args.landing, args.heartbeats, args.checkpoint, args.out,
            sink="parquet" if args.out else "console", available_now=args.once, delay=args.delay, name=name,
        )
    else:
        scorer = args.model or Lexicon.from_table(spark.read.parquet(args.lexicon))
        query = RS.start_rolling_sentiment(
            spark, args.landing, args.heartbeats, args.checkpoint, scorer, options, available_now=args.once, delay=args.delay,
            connector=args.connector, name=name,
        )
    reported, ended = -1, False
    while not ended:
        ended = query.awaitTermination(30)
        for progress in query.recentProgress:
            if progress["batchId"] > reported:
                reported = progress["batchId"]
                if late := RS.too_late(progress):
                    print(f"batch {reported}: {late} rows came too late and were left out; a longer --delay keeps them", file=sys.stderr)
    return 0


def run_heartbeat(argv: list[str]) -> None:
    from murmur.session import build_session
    from murmur.streaming.rolling import write_heartbeat

    parser = argparse.ArgumentParser(prog="murmur heartbeat")
    parser.add_argument("heartbeats", help="the folder that the streams read heartbeats from")
    parser.add_argument("--at", type=dt.datetime.fromisoformat, help="everything up to this time has landed (default: now)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    write_heartbeat(build_session(args.master), args.heartbeats, args.at or dt.datetime.now(dt.timezone.utc))


def main() -> None:
    argv = sys.argv[1:]
    if argv and argv[0] == "stream":
        sys.exit(run_stream(argv[1:]))
    if argv and argv[0] == "heartbeat":
        run_heartbeat(argv[1:])
        return
    run_batch(argv)


if __name__ == "__main__":
    main()
