"""Run an external grouper program inside Spark tasks."""
