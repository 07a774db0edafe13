"""fathom: Spark DataFrame jobs for preparing, scoring and evaluating machine-learning data.

Two domains are covered:

* sensor recordings (accelerometer and gyroscope logs with labelled activity intervals):
  alignment, labelling, normalisation, windowing, splitting and per-step evaluation;
* graded retina photographs (label files plus an image store): manifest checks, splitting,
  balancing, shuffling, batching, pixel preparation, augmentation, scoring, evaluation and
  activation heat maps.

Every operator takes and returns Spark DataFrames.  ``fathom.plans`` holds one ready-made job per
named query, each a function of ``(spark, data_dir)`` that reads the Parquet tables in
``data_dir``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
