"""logloom: batch and streaming analytics over search and web access logs on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions built from Spark's own expressions:

* ``logloom.functions`` -- column expressions (URL-like keywords, hosts, field parsing, keyed hashing)
* ``logloom.sources``   -- readers for delivered text files and typed tables, and text sinks
* ``logloom.operators`` -- the analytics: user activity, keywords, ranks, URIs, joins, samples, sketches
* ``logloom.plans``     -- ready-made queries over a folder of tables, and batch jobs that write results
* ``logloom.streaming`` -- Structured Streaming versions of the running counts and file ingestion
"""

__version__ = "0.1.0"
