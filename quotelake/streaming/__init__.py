"""Structured Streaming versions of the jobs.

Quotes can be restated days later and must still be processed, so there is no watermark and state could never expire.
Instead, each micro-batch is merged by key into the stored result, reading only the affected partitions. All writes
are idempotent, so replays do not create duplicates.
"""
