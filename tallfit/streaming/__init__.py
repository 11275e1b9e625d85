"""Structured Streaming jobs: running fits, windowed fits, labeling and de-duplicating sinks.

Streams keep their state in Spark's state store under a checkpoint location inside
the job's work folder, so a stopped query restarted with the same work folder
resumes after the last committed micro-batch: no row is lost or counted twice.
"""
