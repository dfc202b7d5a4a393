"""Structured Streaming jobs over arriving report lines and reference prices.

Each job reads its input with ``readStream`` and handles every micro-batch in
``foreachBatch``.  A batch's output goes to its own ``batch_id=N`` partition,
written with a dynamic partition overwrite: the partition appears in one
commit, and a batch replayed after a failure replaces it instead of adding
to it.  Together with the stream checkpoint this makes every job
exactly-once: a restart neither loses nor repeats a batch.
"""
