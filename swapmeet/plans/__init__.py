"""Batch jobs.

Each job is a function from DataFrames to a DataFrame. Its entry point, `run_<job>(spark, data_dir)`,
reads the tables from a data directory and runs the job with its default parameters. Jobs that
write output also take `work_dir`; rerunning with the same directory safely resumes or repeats
the job.

Each package's `sql` module contains equivalent reference queries, which the tests run in DuckDB.
"""
