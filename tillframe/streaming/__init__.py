"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Each job takes a warehouse and a streaming DataFrame and returns a ``Job``: a list of configured stream writers.
``running.start`` runs them continuously; ``running.run_available_now`` processes the available data and stops.
Checkpoints are stored in the warehouse, so a restarted job resumes where it stopped.
"""
