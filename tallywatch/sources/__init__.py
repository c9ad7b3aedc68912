"""Input readers and output storage for any Spark-supported file system."""
