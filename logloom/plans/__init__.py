"""Ready-made queries over a folder of Parquet tables, and batch jobs that write their results.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame; the folder holds
``search_log``, ``access_log``, ``user_info`` and ``raw_lines``. Constants ending in ``_SQL`` state
the same results in plain SQL over those tables, for checking the Spark plans independently.
"""
