"""Structured Streaming jobs over raw files arriving in a folder.

Each job reads new files as micro-batches, applies the same staging rules
as the batch layer, keeps its state in Spark's state store and records its
progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or doubling input.
"""
