"""Run a keyword job from raw text logs to a text folder.

    python -m logsift frequency INPUT OUTPUT [--keywords qunar elong ...] [--strict]
    python -m logsift exclusion INPUT OUTPUT [--include ...] [--exclude ...] [--strict]

INPUT is a file, folder or glob of text logs; OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse

from logsift.functions import EXCLUDE_KEYWORDS, FREQUENCY_KEYWORDS, INCLUDE_KEYWORDS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logsift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    freq = sub.add_parser("frequency", help="records per client and keyword")
    freq.add_argument("input")
    freq.add_argument("output")
    freq.add_argument("--keywords", nargs="*", default=list(FREQUENCY_KEYWORDS))
    freq.add_argument("--strict", action="store_true", help="fail on a malformed matching record")
    excl = sub.add_parser("exclusion", help="include hits per client never vetoed")
    excl.add_argument("input")
    excl.add_argument("output")
    excl.add_argument("--include", nargs="*", default=list(INCLUDE_KEYWORDS))
    excl.add_argument("--exclude", nargs="*", default=list(EXCLUDE_KEYWORDS))
    excl.add_argument("--strict", action="store_true", help="fail on a malformed matching record")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from logsift.plans import jobs

    spark = SparkSession.builder.appName(f"logsift-{args.job}").getOrCreate()
    if args.job == "frequency":
        jobs.keyword_frequency_text(spark, args.input, args.output, args.keywords, strict=args.strict)
    else:
        jobs.find_and_exclude_text(spark, args.input, args.output, args.include, args.exclude, strict=args.strict)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
