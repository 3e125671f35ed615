"""Reports on the stored tables and feeds. Each takes a SparkSession and a data directory."""
