"""Spark MLlib jobs that train models on posts and reader-provided labels."""
