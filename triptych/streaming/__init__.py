"""Structured Streaming jobs that update results incrementally as files arrive.

Each job stores its checkpoint and results in one output folder. When restarted on that folder, it resumes from
the checkpoint without losing or duplicating rows. Late data is never dropped, so there are no watermarks.
With ``expire``, a job deletes versions superseded by compaction, but only those it wrote during the current run.
"""
