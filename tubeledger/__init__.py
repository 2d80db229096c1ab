"""tubeledger: creator and post analytics as composable Spark DataFrame jobs.

The library keeps a warehouse of video creators and their posts current from
daily extraction runs, resolves creators' channel handles from encyclopedia
pages, checks data quality, and reports each creator's top posts, top tags and
monthly publishing activity.

Subpackages:

* ``functions``  -- Column expressions (month labels, tag and handle cleaning).
* ``sources``    -- Readers and writers: Parquet tables, JSON, CSV, JDBC, API fetches.
* ``operators``  -- DataFrame-to-DataFrame building blocks (staging, joins,
                    rankings, merges, API-response parsing, quality checks).
* ``plans``      -- End-to-end jobs that read the tables and compose operators.
* ``streaming``  -- Structured Streaming versions of the landing-zone jobs.
"""

__version__ = "0.1.0"
