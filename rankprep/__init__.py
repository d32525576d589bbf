"""rankprep: Spark jobs that turn hotel search, detail-view and booking logs into ranking signals.

The package is organised by role:

* ``sources``   - reading the log tables (batch and stream) and the stays CSV export.
* ``functions`` - column expressions: search attributes, wall-clock times, ledger rules, decay curves.
* ``operators`` - DataFrame -> DataFrame steps: scoping filters, extracts, sessions, ledger,
  popularity, recency, quality reports.
* ``plans``     - whole jobs over a folder of tables, one function per published result.
* ``streaming`` - the same jobs kept current from tables read as streams.
"""

__all__ = ["runtime"]
