"""Structured Streaming jobs that keep tables up to date between nightly runs.

Record versions can arrive weeks late and must still restate past results, so no job uses a
watermark. Versions are ranked by load order rather than processing time, and results do not
depend on micro-batch boundaries.
"""
