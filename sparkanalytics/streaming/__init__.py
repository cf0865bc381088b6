"""Structured Streaming jobs that end equal to their batch counterparts.

Every job keeps its progress and operator state in a checkpoint folder, and writes
each micro-batch's output to its own folder ``batch_id=N`` with overwrite. A batch
replayed after a restart therefore rewrites exactly the same files: nothing is
counted twice and nothing is lost. Readers merge the batch folders.
"""
