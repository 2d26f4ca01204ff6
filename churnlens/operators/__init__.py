"""DataFrame-to-DataFrame operators of the churn survival analytics."""
