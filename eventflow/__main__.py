"""Command line: run one named job over a tables folder and write Parquet.

    python -m eventflow list
    python -m eventflow run NAME TABLES_DIR OUTPUT_DIR
    python -m eventflow stream-sliding LANDING OUTPUT QUARANTINE CHECKPOINT

``stream-sliding`` processes every page-event file landed so far (resuming
from CHECKPOINT) and appends closed windows to OUTPUT and rejected lines to
QUARANTINE.

The session is taken from ``spark-submit`` or built with the library's
defaults; ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    from eventflow.plans.registry import JOBS

    if len(argv) >= 1 and argv[0] == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if len(argv) >= 5 and argv[0] == "stream-sliding":
        return _stream_sliding(argv[1:])
    if len(argv) != 4 or argv[0] != "run":
        print(__doc__)
        return 2
    _, name, tables_dir, output_dir = argv
    from eventflow.session import builder, checkpoint_dir

    spark = builder(f"eventflow-{name}").getOrCreate()
    checkpoint_dir(spark)
    JOBS[name](spark, tables_dir).write.mode("overwrite").parquet(output_dir)
    return 0


def _stream_sliding(args: list[str]) -> int:
    import argparse

    from eventflow.session import builder, checkpoint_dir
    from eventflow.streaming.page_counts import SlidingCountJob

    parser = argparse.ArgumentParser(prog="eventflow stream-sliding")
    parser.add_argument("landing")
    parser.add_argument("output")
    parser.add_argument("quarantine")
    parser.add_argument("checkpoint")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    opts = parser.parse_args(args)
    spark = builder("eventflow-stream-sliding").getOrCreate()
    checkpoint_dir(spark)
    job = SlidingCountJob(
        spark, opts.landing, opts.output, opts.quarantine, opts.checkpoint, opts.max_files_per_trigger
    )
    job.run_available()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
