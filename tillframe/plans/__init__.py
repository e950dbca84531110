"""Batch jobs that build the warehouse and keep it up to date."""
