"""Incremental jobs on Structured Streaming.

Sources are folders where new files arrive; every job keeps its progress (and any
aggregation state) in a checkpoint folder, so a stopped job resumes where it left off.
Results go to a keyed change table: each micro-batch writes its changed rows under its
own batch id with dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.  Reading a change table takes
the latest row per key.
"""
