"""churnlens: behavioural churn and survival analytics on Spark.

The package turns shopper, order-item and clickstream tables into a per-customer
feature mart with right-censored survival labels, analyses it (collinearity,
Kaplan-Meier, log-rank, ridge Cox regression), trains a gradient-boosted Cox
model, and produces risk scores, alert tiers and dashboard tables.  Every pass
over customer rows runs as a Spark job; the driver only ever holds data whose
size is bounded by the number of features, distinct durations, bins or tree
nodes.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
