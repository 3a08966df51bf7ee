"""Structured Streaming versions of the incremental jobs.

Every stream writes through ``foreachBatch`` into a sink folder laid out as
``<sink>/epoch=<batch id>/``.  A batch that runs again after a failure
overwrites its own folder with the same rows, and rows whose key was
committed by an earlier batch are dropped, so each key is written once no
matter how deliveries are split into batches or how often the query
restarts from its checkpoint.
"""
