"""Quarterly portfolio reporting on Spark DataFrames.

The package turns the extracts of an R&D funding programme (projects, the
companies taking part in them, research units, municipalities, industry codes
and IP filings) into the three quarterly reports the programme publishes, plus
the checks, breakdowns and file-library queries around them.

Sub-packages:

* ``functions`` – column expressions (name folding, day-first dates, labels).
* ``sources``   – declared-schema readers: Parquet extracts, workbooks, listings.
* ``operators`` – reusable DataFrame operators (lookups, ordered collapse and
  explode, cumulative-versus-quarter indicators, column contracts).
* ``plans``     – the reports and queries composed from those operators.
* ``sinks``     – publishing: period partitions, catalog tables, CSV, workbooks.
* ``streaming`` – incremental versions fed by Structured Streaming.
"""

from quarterbook.period import Period

__all__ = ["Period"]
