"""Structured Streaming jobs.

Each job has a `start_*` function that runs on any streaming DataFrame until it is stopped, and a
function taking `(spark, data_dir)` that replays a stored table through it and returns the result.

Claims may arrive months late and must still be counted, so no job uses a watermark. Every job can
be stopped at any time and restarted on the same output directory with exactly-once semantics.
"""
