"""flightlens: Spark jobs for airline on-time records that land as one file per year.

The package loads the raw yearly lines into typed flights, cleans and profiles
them, reports yearly trends and airport and state roll-ups, analyses the route
network, and encrypts payload files.  Every job is a DataFrame plan, so the
same code runs on a laptop session or a cluster.

Layout:

* ``functions``  column expressions (text parsing, payload cipher steps)
* ``sources``    readers for the landing tables and CSV files, table sinks
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      jobs that read the tables, run operators and store results
* ``streaming``  Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"
