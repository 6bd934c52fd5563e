"""Batch jobs that compose operators and write their output to tables.

Every write is a batch labelled with the job name and its ``as_of``. Rerunning a job with the same ``as_of``
skips existing batches, so an interrupted run resumes where it stopped.
"""
