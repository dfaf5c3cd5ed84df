"""Run a batch job from the command line.

    python -m logloom <job> <input> [<lookup>] <output>

Inputs are Parquet tables or text files of any name. ``--tree`` marks an input folder that holds
several kinds of delivered files. See ``logloom.plans.jobs``.
"""

from __future__ import annotations

import argparse
import json

from logloom.plans import ingest_jobs, jobs
from logloom.session import build_session
from logloom.sources.delivered import Source

# Jobs taking (spark, input, output).
SINGLE_INPUT = {
    "heavy_user_count": jobs.heavy_user_count_job,
    "heavy_user_share": jobs.heavy_user_share_job,
    "heavy_user_examples": jobs.heavy_user_examples_job,
    "url_search_count": jobs.url_search_count_job,
    "url_search_share": jobs.url_search_share_job,
    "url_click_rate": jobs.url_click_rate_job,
    "frequent_term_users": jobs.frequent_term_users_job,
    "rank_cdf": jobs.rank_cdf_job,
    "top_term_keywords": jobs.top_term_keywords_job,
    "term_users": jobs.term_users_job,
    "pv_uv": jobs.pv_uv_job,
    "user_trails": jobs.user_trails_job,
    "top_uris": jobs.top_uris_job,
    "sorted_sample": jobs.sorted_sample_job,
    "join_files": ingest_jobs.join_files_job,
    "ingest_search": ingest_jobs.ingest_search_files,
    "ingest_access": ingest_jobs.ingest_access_files,
    "load_user_lookup": ingest_jobs.load_user_lookup,
}

# Jobs taking (spark, input, lookup, output).
WITH_LOOKUP = {
    "lookup_join": jobs.lookup_join_job,
    "shuffle_join": jobs.shuffle_join_job,
}

# Jobs that read text only and take its path as it is.
PLAIN_PATHS = {"sorted_sample", "join_files", "ingest_search", "ingest_access", "load_user_lookup"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__.splitlines()[1])
    parser.add_argument("job", choices=sorted({**SINGLE_INPUT, **WITH_LOOKUP}))
    parser.add_argument("paths", nargs="+", help="input [lookup] output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", choices=["auto", "parquet", "text"], default="auto", help="format of the inputs")
    parser.add_argument("--tree", action="store_true", help="tell the inputs' files apart by folder and suffix")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.job not in PLAIN_PATHS:
        args.paths[:-1] = [Source(path, args.format, args.tree) for path in args.paths[:-1]]
    if args.job in WITH_LOOKUP:
        if len(args.paths) != 3:
            parser.error(f"{args.job} takes <input> <lookup> <output>")
        result = WITH_LOOKUP[args.job](spark, *args.paths)
    else:
        if len(args.paths) != 2:
            parser.error(f"{args.job} takes <input> <output>")
        result = SINGLE_INPUT[args.job](spark, *args.paths)
    if isinstance(result, (int, dict)):
        print(json.dumps(result))
    spark.stop()


if __name__ == "__main__":
    main()
