"""Column expressions. They run in the JVM and never trigger a Spark job."""
