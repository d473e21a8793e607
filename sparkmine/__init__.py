"""sparkmine: data-mining jobs expressed as Spark DataFrame plans.

Modules:

- ``sources``: parsers that turn raw text tables (rating blocks, baskets,
  adjacency lists, word vectors, stored review pages) into typed DataFrames,
  plus sinks that write text, CSV and round-trip tables.
- ``functions``: ``Column -> Column`` helpers (string cleaning, HTML text,
  distances, Porter stemming).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (graph
  recommendation, itemsets, profiling, ordered scans, sampling, features,
  evaluation, text featurization, clustering, models).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` that reads
  the input tables under ``data_dir`` and returns a DataFrame.
- ``streaming``: incremental versions of the review-cleaning and counting jobs.
"""

__version__ = "0.1.0"
