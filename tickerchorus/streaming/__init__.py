"""Structured Streaming jobs that incrementally update extracts, signals, weights and prices.

Each job has a ``start_...`` function, which returns its running queries, and a ``read_...``
function for its results. Results and checkpoint are both stored in the job's folder, so a job
restarted on the same folder resumes with exactly-once semantics.

The jobs set no watermark. Comments can arrive weeks late and must still count toward their event-time month.
"""
