"""Read-only reports. Each takes a SparkSession and the data directory that contains the tables."""
