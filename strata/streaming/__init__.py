"""Incremental (Structured Streaming) versions of the job's steps.

Every query runs with ``trigger(availableNow=True)``: it processes what has arrived and stops,
and its checkpoint lets the next run resume there. Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writes keyed by the micro-batch id (a replayed batch overwrites its own
output), so a run killed at any point can simply be started again.
"""
