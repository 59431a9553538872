"""Models trained on the event data with Spark ML."""
