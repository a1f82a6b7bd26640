"""Batch operators: DataFrame transformations and table maintenance jobs."""
