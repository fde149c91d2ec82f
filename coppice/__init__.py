"""Clean tabular data, train and score decision trees, and benchmark training scalability on Apache Spark."""
