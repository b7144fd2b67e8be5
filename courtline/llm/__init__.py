"""Text and vector operators for preparing training data, each one a Spark job."""
