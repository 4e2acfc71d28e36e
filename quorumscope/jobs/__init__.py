"""Batch jobs that maintain stored tables. Each commits once, so failed runs are safe to retry."""
