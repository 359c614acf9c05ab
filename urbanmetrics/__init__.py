"""Urban environmental sensing and local news analytics on Apache Spark.

The package turns four raw sensor feeds (hour-wide air quality and municipal
weather, daily noise levels, gridded weather responses) into a daily star
schema, extracts and scores newspaper headlines, and answers map, history and
profiling questions.  Every public function maps DataFrames to DataFrames or
runs a Spark job over tables; nothing collects a large table to the driver.

Subpackages:

* ``functions``  -- Column expressions (dates, means, colours, link dates).
* ``sources``    -- readers for landed and published files.
* ``sinks``      -- landing writers, exports and warehouse loads.
* ``operators``  -- table-level operators (conforming, validation, merges,
  headline extraction, sentiment scoring, tessellation, profiles).
* ``plans``      -- runnable jobs over a folder of tables, one per question.
* ``streaming``  -- incremental Structured Streaming versions of the landings
  and loads.
"""

__version__ = "0.1.0"
