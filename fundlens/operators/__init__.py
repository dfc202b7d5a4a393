"""DataFrame-in, DataFrame-out transformations.  None of them triggers a Spark action."""
