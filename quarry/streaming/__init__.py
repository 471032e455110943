"""Structured Streaming versions of the running reports.

Each job watches a folder for new files, keeps its running aggregate in Spark's state
store, and writes every micro-batch's changed groups into an output table with a keyed
replace. Progress is checkpointed, so a restart after a stop resumes from the last
committed batch: a replayed batch rewrites the same values, and nothing is counted twice.
"""
