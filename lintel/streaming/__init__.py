"""Structured Streaming ingestion, feature preparation, scoring and monitoring.

Each builder returns a `DataStreamWriter` that checkpoints inside its output folder. Start it with
any trigger, or pass it to `runner.run_available_now`. Output is exactly-once across restarts.
"""
