"""fundlens: fund holdings analytics on Apache Spark.

Monthly holdings reports arrive as CSV files whose fund and month are only in
the file name.  fundlens turns them into one typed holdings table, reconciles
reported bond and equity prices against reference prices, and computes fund
returns and rankings.  Every job is a Spark DataFrame plan, so the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
