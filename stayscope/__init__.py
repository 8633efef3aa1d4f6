"""Customer churn analytics on Spark: clean, train, score, explain and monitor."""
