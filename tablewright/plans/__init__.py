"""The jobs and reports on coffee sales and athletes.

Each is a function of a session and a data folder (see :mod:`tablewright.catalog`) that returns a
DataFrame. Those that write also take an ``output_dir``, by default a new place in the cluster's
shared folder. Where SQL can state the result of ``some_report``, the constant ``SOME_REPORT_SQL``
beside it does so for DuckDB, and the tests hold the two against each other.
"""
