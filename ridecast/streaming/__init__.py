"""Incremental jobs built on Structured Streaming.

Each run processes the files added since the previous run and then stops, so a scheduler controls the frequency.
Late rows are never dropped, and results do not depend on batch sizes, arrival order or restarts.
"""
