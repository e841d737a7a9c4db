"""Batch jobs that read input tables, compose operators and models, and write the results."""
