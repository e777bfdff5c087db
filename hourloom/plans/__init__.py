"""Jobs: functions that take `(spark, data_dir)`, read the stored tables, apply operators and return a result.

Jobs that write output accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
If a job can be expressed in plain SQL, an equivalent DuckDB query of the same name is stored alongside it.

Terminology:

- entry: an ingested time entry with a task id, start time and duration. Includes duplicates and negative durations.
- timed entry: a time entry with a user id, start time and positive duration, regardless of its task.
- project: the list name in the current document of an entry's task.
- hours: summed durations, each attributed entirely to its start time and never derived as end minus start.
"""
