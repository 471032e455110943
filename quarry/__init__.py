"""quarry: batch and streaming data jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``quarry.sources``   - readers and writers (CSV dialects, JSON, XML, text, ORC, Avro,
                         Parquet, JDBC, stored tables, photo metadata).
* ``quarry.functions`` - column expressions built from Spark's native functions
                         (lenient parsing, truncated rates, opening hours, array helpers)
                         and their registration as SQL functions.
* ``quarry.operators`` - reusable DataFrame -> DataFrame operators (schema mapping,
                         nesting and flattening, ranking, versioning, graph walks, reuse).
* ``quarry.plans``     - the end-to-end jobs, one module per business domain.
* ``quarry.streaming`` - Structured Streaming versions of the running reports.

Every operator stays lazy and returns a DataFrame; nothing collects table data to the
driver.
"""

__version__ = "0.1.0"
