"""Spark-native content-based title recommender.

The package turns raw catalogue dumps into a cosine-similarity index and answers
tables or streams of recommend and search requests against it.  It also profiles
the catalogue, checks data contracts, aggregates the service's request log into
time-windowed metrics and scores recorded answers of evaluation runs.

Layout:

* ``sources``   -- declared schemas, readers and writers for dumps and stores.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- jobs that read a folder of tables and compose operators.
* ``streaming`` -- Structured Streaming versions of the serving and metric jobs.
"""

from marquee.session import build_session, clear_work, work_root

__all__ = ["build_session", "clear_work", "work_root"]
