"""Batch jobs that apply plans to a warehouse and commit the results."""
