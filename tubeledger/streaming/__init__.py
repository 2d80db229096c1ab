"""Structured Streaming versions of the landing-zone jobs.

Each stream is a streaming aggregation keyed by video or request, whose
state lives in Spark's state store; ``foreachBatch`` logs the keys each
micro-batch changed.  See ``state.ChangeLog`` for how a batch is written
exactly once and how a stopped stream resumes.
"""
