"""Command-line runner for the jobs: ``python -m bytemeter <job> [options]``.

Jobs:
  provision  load provisioning rows into the user store (repeat-safe)
  hourly     the hourly job for one UTC hour
  backfill   the hourly job for every archived hour
  stream     the streaming job on a Kafka topic, or on a recorded feed
  compact    turn the streaming job's small archive files into large ones, also while it runs

Result tables are Parquet folders, or JDBC tables when ``--jdbc-url`` is
given; the password is read from the environment variable named by
``--jdbc-password-env`` and never printed.
"""

from __future__ import annotations

import argparse
import os

from bytemeter import schemas
from bytemeter.session import build_session
from bytemeter.sources.stores import APPEND, REPEAT_SAFE, REPLACE, HourlyTable, JdbcTable, ParquetTable, VersionedTable
from bytemeter.sources.streamed import StreamedTable


def _table(spark, args, name: str, path: str | None, schema, kind=ParquetTable):
    if args.jdbc_url:
        options = {"url": args.jdbc_url}
        if args.jdbc_user:
            options["user"] = args.jdbc_user
        if args.jdbc_password_env:
            options["password"] = os.environ[args.jdbc_password_env]
        if args.jdbc_driver:
            options["driver"] = args.jdbc_driver
        options |= dict(option.split("=", 1) for option in args.jdbc_option)
        return JdbcTable(spark, name, schema, options)
    if not path:
        raise SystemExit(f"give a folder for the {name} table, or --jdbc-url")
    return kind(spark, path, schema)


def main(argv: list[str] | None = None, spark=None) -> None:
    """Run one job; ``spark`` is an existing session to use instead of a new one."""
    parser = argparse.ArgumentParser(prog="bytemeter", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["provision", "hourly", "backfill", "stream", "compact"])
    parser.add_argument("--master", help="Spark master; default from spark-submit")
    parser.add_argument("--subscribers", help="provisioning rows (Parquet)")
    parser.add_argument("--users", help="user store folder (Parquet)")
    parser.add_argument("--user-rejects", help="folder for refused provisioning rows")
    parser.add_argument("--archive", help="hour-partitioned archive folder")
    parser.add_argument("--historical", help="historical store folder")
    parser.add_argument("--bytes-hourly", help="bytes_hourly folder")
    parser.add_argument("--quota-report", help="user_quota_limit folder")
    parser.add_argument("--bytes", help="bytes folder (5-minute totals)")
    parser.add_argument("--rejects", help="folder for records that do not decode")
    parser.add_argument("--checkpoints", help="folder for the streaming checkpoints")
    parser.add_argument("--hour", help="ISO-8601 instant with offset naming the UTC hour")
    parser.add_argument("--append", action="store_true", help="plain append instead of repeat-safe")
    parser.add_argument("--replace", action="store_true", help="replace the published results of the job's hours")
    parser.add_argument("--kafka-servers")
    parser.add_argument("--trigger-interval", help="time between micro-batches, such as '1 minute'")
    parser.add_argument("--max-records", type=int, help="most Kafka records in a micro-batch")
    parser.add_argument("--topic", default="devices")
    parser.add_argument(
        "--starting-offsets", default="earliest", help="Kafka startingOffsets, or for a recording an ISO instant"
    )
    parser.add_argument("--tolerate-data-loss", action="store_true")
    parser.add_argument("--recorded-feed", help="replay a recorded topic table instead of Kafka")
    parser.add_argument(
        "--recorded-by-hour", action="store_true", help="the recording has one arrival_hour= folder per broker hour"
    )
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env")
    parser.add_argument("--jdbc-driver")
    parser.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
        help="a further JDBC option of Spark, such as numPartitions=8 or batchsize=10000",
    )
    args = parser.parse_args(argv)

    spark = spark or build_session("bytemeter-" + args.job, args.master)
    if args.replace and (args.append or args.jdbc_url or args.job not in ("hourly", "backfill")):
        parser.error("--replace is for the hourly job and the backfill, with result folders and no --append")
    mode = REPLACE if args.replace else APPEND if args.append else REPEAT_SAFE

    if args.job == "provision":
        from bytemeter.plans.provisioning import load_users

        subscribers = spark.read.schema(schemas.USERS).parquet(args.subscribers)
        store = _table(spark, args, "user_metadata", args.users, schemas.USERS, VersionedTable)
        rejects = ParquetTable(spark, args.user_rejects, schemas.USERS)
        load_users(subscribers, store, rejects)
        return

    if args.job == "compact":
        from bytemeter.sources.live_archive import LiveArchive

        LiveArchive(spark, args.archive).compact()
        return

    users = _table(spark, args, "user_metadata", args.users, schemas.USERS, VersionedTable).read()

    if args.job in ("hourly", "backfill"):
        from bytemeter.plans import hourly
        from bytemeter.sources.archive import read_archive

        out = hourly.HourlyOutputs(
            bytes_hourly=_table(spark, args, "bytes_hourly", args.bytes_hourly, schemas.METRICS, HourlyTable),
            quota_report=_table(spark, args, "user_quota_limit", args.quota_report, schemas.QUOTA_REPORT, HourlyTable),
            historical_path=args.historical,
            mode=mode,
        )
        archive = read_archive(spark, args.archive)
        if args.job == "hourly":
            hourly.run_hour(archive, users, args.hour, out)
        else:
            hourly.run_all_hours(archive, users, out)
        return

    from bytemeter.operators.enrich import busy_ids
    from bytemeter.sources.feed import read_kafka, replay_feed
    from bytemeter.sources.live_archive import LiveArchive
    from bytemeter.streaming.jobs import StreamOutputs, drain, start_usage_job

    if args.recorded_feed:
        records = replay_feed(
            spark,
            args.recorded_feed,
            fail_on_data_loss=not args.tolerate_data_loss,
            hour_partitioned=args.recorded_by_hour,
            starting=args.starting_offsets,
        )
    else:
        records = read_kafka(
            spark,
            args.kafka_servers,
            args.topic,
            starting_offsets=args.starting_offsets,
            fail_on_data_loss=not args.tolerate_data_loss,
            max_offsets_per_trigger=args.max_records,
        )
    out = StreamOutputs(
        archive_path=args.archive,
        rejects_path=args.rejects,
        bytes_table=_table(spark, args, "bytes", args.bytes, schemas.METRICS, StreamedTable),
        checkpoint_root=args.checkpoints,
        mode=mode,
    )
    trigger = {"processingTime": args.trigger_interval} if args.trigger_interval else None
    archived = LiveArchive(spark, args.archive).read()
    busy = busy_ids(archived) if archived is not None else []
    queries = start_usage_job(records, users, out, trigger=trigger, busy=busy)
    if args.recorded_feed:
        drain(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
