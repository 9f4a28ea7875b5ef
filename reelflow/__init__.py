"""reelflow: a Spark-native toolkit for a movie recommender and a device-log intake.

Two halves share one style -- every job is a DataFrame plan that Catalyst and AQE
optimise:

* recommender: load catalog, ratings and tags; popularity and per-genre rankings;
  matrix-factorisation training, tuning and top-k recommendations; item similarity;
  re-scoring of similar items as new ratings stream in.
* intake: route delimited device-log lines by file name, parse them against a field
  registry, validate them with format rules, publish clean rows as JSON messages and
  keep rejected rows with all their errors.

Modules:
  functions   column expressions (trimming, strict number parsing, formats, time keys, vectors)
  sources     readers and writers (text deliveries, stored tables, file-backed topics, folders)
  operators   DataFrame -> DataFrame transforms, one per documented operation
  plans       table-level jobs: read the stored tables, run operators, write outputs
  streaming   Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
