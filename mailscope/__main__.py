"""Command line: list the jobs, run one over a folder of stored tables, or keep a stream running.

    python -m mailscope list
    python -m mailscope run link_findings /data/mail --out /data/reports/link_findings
    python -m mailscope run threat_trend /data/mail --show 20
    python -m mailscope run batch_score /data/mail --set model_path=/models/v1 --out /data/scores
    python -m mailscope stream links /data/links --path /data/landing --every "1 minute"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mailscope.plans import alerts, corpus, index, links, mailbox, models, streams, topic
from mailscope.session import build_session
from mailscope.streaming import io, live

MODULES = [topic, links, alerts, corpus, index, mailbox, models, streams]
HELPERS = {"topic", "corpus", "index", "usable", "phishing_score", "search", "encode_json", "decode_json",
           "link_occurrences", "distinct_link_urls", "content_digest", "fit_and_save", "fit_hashed", "hashed_model", "chosen_model"}


def jobs() -> dict:
    """Every job function ``(spark, base_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding one Parquet table per name")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--set", action="append", default=[], metavar="NAME=TEXT", help="a text parameter of the job")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    stream = sub.add_parser("stream", help="run a stream until it is stopped")
    stream.add_argument("name", choices=[*live.STREAMS, "service"])
    stream.add_argument("out_dir", help="folder for the results and the checkpoint")
    stream.add_argument("--path", help="landing folder to read")
    stream.add_argument("--servers", help="Kafka servers, with --topic to read and --out-topic to write")
    stream.add_argument("--topic")
    stream.add_argument("--out-topic")
    stream.add_argument("--model-path", help="saved model for the score stream")
    stream.add_argument("--every", default="1 minute", help="time between batches")
    stream.add_argument("--once", action="store_true", help="handle what has arrived, then stop")
    stream.add_argument("--max-per-batch", type=int, help="files or Kafka records in a batch at most")
    stream.add_argument("--dedup-within", default="7 days", help="drop copies that arrive within this time")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "stream":
        spark = build_session(args.master, app_name=f"mailscope-{args.name}")
        options = {"path": args.path, "topic": args.topic, "servers": args.servers, "out_topic": args.out_topic,
                   "model_path": args.model_path, "every": None if args.once else args.every,
                   "max_per_batch": args.max_per_batch, "dedup_within": args.dedup_within}
        if args.name == "service":
            queries = live.start_service(spark, args.out_dir, **options)
            if not args.once:
                spark.streams.awaitAnyTermination()  # raises if a stream fails, which ends the others too
        else:
            queries = [live.start(spark, args.name, args.out_dir, **options)]
        io.drain(*queries)
        return 0
    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m mailscope list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"mailscope-{args.job}")
    result = catalog[args.job](spark, args.base_dir, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
