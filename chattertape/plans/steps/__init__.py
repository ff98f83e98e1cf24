"""Debugging jobs that run either of the two pipelines up to a given step.

Use them to inspect intermediate rows when a post is missing or a metric looks wrong. Each job is
named after its final operator and builds on the previous job.
"""
