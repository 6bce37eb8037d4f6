"""Command line: run the main jobs with ``python -m millrace <command> ...``.

Commands:

* ``audit TABLES_DIR LOG``            audit every table named in TABLES_DIR/audit_rules.parquet and
                                      append the reports to the log at LOG
                                      (``--table``: LOG names a catalog table, not a path)
* ``csv-to-parquet SRC DST``          convert the release CSV export (declared string schema) to
                                      Parquet, replacing DST, and print the reconciliation row
* ``count-keys SRC DST``              count text lines by first field and write key<TAB>count to DST
* ``stream-csv SRC DST CHECKPOINT``   stream release CSV files from SRC into Parquet at DST, one file
                                      per micro-batch, until stopped (``--drain`` stops when idle)
"""

from __future__ import annotations

import argparse

from millrace.plans import loading, quality
from millrace.session import build_session
from millrace.streaming.files import csv_stream, drain, stream_to_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace")
    sub = parser.add_subparsers(dest="command", required=True)
    audit = sub.add_parser("audit")
    audit.add_argument("tables_dir")
    audit.add_argument("log")
    audit.add_argument("--table", action="store_true")
    convert = sub.add_parser("csv-to-parquet")
    convert.add_argument("src")
    convert.add_argument("dst")
    convert.add_argument("--max-files", type=int, default=25)
    count = sub.add_parser("count-keys")
    count.add_argument("src")
    count.add_argument("dst")
    stream = sub.add_parser("stream-csv")
    stream.add_argument("src")
    stream.add_argument("dst")
    stream.add_argument("checkpoint")
    stream.add_argument("--trigger", default="60 seconds")
    stream.add_argument("--drain", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(f"millrace-{args.command}")
    if args.command == "audit":
        log = {"log_table" if args.table else "log_path": args.log}
        quality.audit_all_tables(spark, args.tables_dir, as_of=None, **log).show(truncate=False)
    elif args.command == "csv-to-parquet":
        loading.releases_csv_to_parquet(spark, args.src, args.dst, max_files=args.max_files)
        loading.releases_load_reconcile(spark, args.src, args.dst).show()
    elif args.command == "count-keys":
        loading.first_field_count(spark, args.src, args.dst).orderBy("key").show(50, truncate=False)
    elif args.command == "stream-csv":
        query = stream_to_parquet(csv_stream(spark, args.src, loading.RELEASE_SCHEMA, max_files=1),
                                  args.dst, args.checkpoint, partitions=20, processing_time=args.trigger)
        if args.drain:
            drain(query)
        else:
            query.awaitTermination()


if __name__ == "__main__":
    main()
