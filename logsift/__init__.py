"""Keyword analytics over raw, pipe-delimited web access logs, on Spark.

The package attributes log records to validated client ids, counts how many of
each client's records contain each keyword, and finds the clients who match one
keyword list but never another, with variants, reports, incremental and
streaming forms of those jobs.

Layout:
    functions  column expressions for the log format's rules
    sources    readers of the landed tables, text logs in and out
    operators  DataFrame-in, DataFrame-out steps
    plans      end-to-end jobs over a folder of tables, and their work folder
    streaming  the jobs as Structured Streaming queries
"""
