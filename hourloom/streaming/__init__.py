"""Structured Streaming jobs that incrementally update result tables.

Entries arrive days or weeks late and must still be counted, so no job uses a watermark. Each micro-batch
reads the pre-batch snapshot of its tables and commits under its own batch id (see `CommitTable`), so replaying
a batch after a restart neither loses nor duplicates data.

Given a `trigger_interval` such as "5 minutes", a job runs until it is stopped. Without one, it processes all
available data and returns its result.
"""
