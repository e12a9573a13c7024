"""thermolex: Spark jobs for word frequencies over delivered text and for city
temperature means over delivered daily readings.

Layout:

* ``sources``   -- readers and writers for the raw tables and delimited files.
* ``functions`` -- column expressions (word normalisation, number and date parsing,
  report formatting).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (tokenising, policy
  means, latest-per-key, checked broadcast joins, ranking).
* ``plans``     -- end-to-end jobs; each takes ``(spark, data_dir, ...)`` and returns a
  DataFrame.
* ``streaming`` -- Structured Streaming jobs that keep the same results current while
  data arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
