"""promosift: find retail promotions in social-media posts with Spark.

The package turns archives of nested JSON posts into compact Parquet, picks
out promotions posted by known deal accounts, adds each one's brand, product,
price text and link, and serves the result to search, filtering, sorting,
analytics and SQL loads.  The same column expressions run on batch tables and
on Structured Streaming feeds.

Layout:

* ``functions`` - ``Column -> Column`` expressions (time parsing, patterns,
  tokens, record shapes).
* ``operators`` - ``DataFrame -> DataFrame`` steps (filters, tagging, board,
  search, analytics, graph jobs).
* ``sources`` - readers and writers (JSON and tar archives, partitioned
  Parquet, JDBC).
* ``streaming`` - feed capture, filtering, de-duplication and deal upserts.
* ``plans`` - end-to-end jobs that read the tables from a folder and run the
  operators, one function per job.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
