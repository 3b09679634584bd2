"""tessera: Spark-native text, film-credit and message-stream analytics.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can prune, push down and plan it, and the work
is partitioned and shuffled by Spark.  Modules:

* ``tessera.sources``    line files, TSV, key/count files, message topics
* ``tessera.functions``  column expressions: tokenisers, trimming, credit parsing
* ``tessera.operators``  reusable operators: sequences, counts, ranking, films,
                         ingestion, cleaning, bursts, graphs, sketches
* ``tessera.plans``      end-to-end jobs that read named tables from a folder
* ``tessera.streaming``  Structured Streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
