"""terrastat: Spark jobs for energy, weather and transit data.

The package turns raw registry deliveries, meter readings, weather station
files and transit disruption polls into clean, reconciled tables. Every job is
a DataFrame-to-DataFrame function, so it runs unchanged on a laptop session or
on a large cluster.

Layout:

- ``functions``: column expressions (parsing, decoding, geometry, text rules).
- ``operators``: reusable table operators (deduplication, reconciliation,
  windows, reshaping, joins against dimensions, quality reports).
- ``sources`` and ``sinks``: readers for landed files and writers for results.
- ``plans``: end-to-end jobs composed from the operators.
- ``streaming``: Structured Streaming variants of the polling jobs.
"""

__version__ = "0.1.0"
