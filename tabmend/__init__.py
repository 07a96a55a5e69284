"""tabmend: profile, clean and repair tables with missing values on Spark.

The package is a set of pure ``DataFrame -> DataFrame`` building blocks:

* ``tabmend.functions`` - column expressions (missing-value tests, text parsing,
  name normalisation).
* ``tabmend.operators`` - reusable table operators (filters, profiles, quantiles,
  histograms, modes, imputers, deduplication, models).
* ``tabmend.sources`` - table and CSV readers and writers.
* ``tabmend.plans`` - ready-made jobs over the ranking and education tables.
* ``tabmend.streaming`` - Structured Streaming jobs over the ranking rows.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
