"""Structured Streaming jobs that incrementally update the tables of a ``Store``.

Each returns a started query. By default it processes the available data and stops; restarting it on the same store
resumes from its checkpoint. Pass ``every="1 minute"`` to keep it running. Give each job its own store.
"""
