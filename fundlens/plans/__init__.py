"""Jobs: each reads its tables from a data folder, runs the operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters.  Jobs
that write (reports, the holdings table, quarantine) take the output
locations as arguments and otherwise use a fresh folder under the session's
shared folder (``spark.checkpoint.dir``).
"""
