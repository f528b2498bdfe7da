"""Idempotent batch jobs. Each takes paths and a run time, and reports its results."""
