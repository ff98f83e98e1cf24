"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes any streaming DataFrame and a root directory, and returns the
running query. The root holds both the job's output and its checkpoint, so restarting with the same
root resumes without data loss or duplicates. Always keep or delete the two together.

The job entry points, which take ``(spark, data_dir)``, replay a stored table through one of these
queries in several micro-batches, stopping and restarting the query between batches.
"""
