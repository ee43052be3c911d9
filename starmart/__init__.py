"""starmart: build and query star-schema warehouses on Spark.

The package turns raw, delivered tables (text measures and dates, labels with case
and white-space variants, repeated and re-sent lines) into typed, key-checked star
schemas, and answers sales and production reports over them.  Every job is a
DataFrame plan: Spark parallelises the parsing, the joins and the aggregations.

Subpackages:

* ``functions``  column expressions: missing tokens, strip and title case, lenient
  numbers and dates, rounding rules, derived attributes, text formats.
* ``sources``    raw table reads and delimited text (CSV) scans and sinks.
* ``operators``  DataFrame operators: first-arrival dedupe, key checks, grouped
  totals, profiling, sketches and ranked cut-offs.
* ``plans``      the warehouse (star specs, create, drop, load) and the report jobs.
* ``streaming``  incremental loads and running reports with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
