"""Run one stream job from the command line.

    python -m devpulse.streaming active ROOT (--files DIR | --brokers HOSTS)
    python -m devpulse.streaming collect ROOT --files DIR [--brokers HOSTS]

``active`` keeps the serving table and seen sets under ROOT from the startup topic, or
from a folder of ``topic_records`` files. ``collect`` takes a folder of
``log_uploads`` files, keeps archive, topics and quarantine under ROOT, and also sends
the logs to Kafka when brokers are named. A job resumes where it stopped. With
``--once`` it ends after the input that is there.
"""

from __future__ import annotations

import argparse
from functools import partial

from devpulse.schemas import STARTUP_TOPIC, TABLES
from devpulse.session import build_session
from devpulse.sources.topics import read_kafka_topic, read_topic_folder, write_kafka_topics
from devpulse.streaming.collector import run_collect
from devpulse.streaming.common import DEFAULT_TRIGGER, run_to_end
from devpulse.streaming.dau import DauPaths, run_dau


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="devpulse.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["active", "collect"])
    parser.add_argument("root", help="shared folder for the job's stores and progress")
    parser.add_argument("--files", help="folder that input files arrive in")
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--once", action="store_true", help="end after the input that is there")
    parser.add_argument("--master", default="local[*]", help="Spark master")
    args = parser.parse_args(argv)
    if not args.files and (args.job == "collect" or not args.brokers):
        parser.error("name the input with --files" + (" or --brokers" if args.job == "active" else ""))
    if args.job == "active" and args.files and args.brokers:
        parser.error("active reads either --files or --brokers")

    spark = build_session(args.master, f"devpulse-{args.job}")
    trigger = {"availableNow": True} if args.once else DEFAULT_TRIGGER
    if args.job == "collect":
        uploads = spark.readStream.schema(TABLES["log_uploads"]).parquet(args.files)
        publish = partial(write_kafka_topics, bootstrap_servers=args.brokers) if args.brokers else None
        query = run_collect(uploads, args.root, trigger, publish)
    else:
        records = (
            read_topic_folder(spark, args.files, STARTUP_TOPIC)
            if args.files
            else read_kafka_topic(spark, STARTUP_TOPIC, args.brokers)
        )
        query = run_dau(records, DauPaths(args.root), trigger)
    run_to_end(query)


if __name__ == "__main__":
    main()
