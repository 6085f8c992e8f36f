"""Structured Streaming jobs that incrementally update tables as run files, observations and responses arrive.

Runs can be loaded days late and must still be processed, so no job uses a watermark and state never expires. Each job
stores its state in tables that are committed atomically with its output. State that grows with the history is
partitioned by day, and each micro-batch reads only the affected partitions.
"""
