"""linecraft: batch and streaming analytics over text lines on Spark.

The library reads tables of raw text lines (word corpora, key/value text,
transaction update logs and web server access logs) and turns them into
reports with Spark DataFrame operations.  Every job is a plain function from
DataFrames to a DataFrame, so it runs unchanged on a laptop or a cluster.

Layout:

* ``linecraft.functions``  Column helpers: tokenizers, strict number parsing,
  access-log time parsing.
* ``linecraft.sources``    Readers: line tables, text files, key/value splits,
  update records, raw and parsed access logs.
* ``linecraft.sinks``      Writers: key/value text, tab-separated tuples,
  replace-a-folder text, log-line rendering.
* ``linecraft.operators``  Reusable operators: top-k, skew-safe gap
  sessionization, connected components, incremental loading.
* ``linecraft.plans``      End-to-end jobs per domain.
* ``linecraft.streaming``  Structured Streaming versions of the jobs.
* ``linecraft.tables``     The jobs bound to a folder of line tables.
"""

__version__ = "0.1.0"
