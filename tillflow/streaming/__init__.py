"""Structured Streaming jobs.

Every job keeps its progress (and any running state) in a checkpoint folder
and writes through ``foreachBatch`` into sinks keyed by micro-batch id with
dynamic partition overwrite.  A batch replayed after a stop or an executor
loss therefore overwrites its own earlier output instead of adding to it:
restarts neither lose nor double rows.
"""
