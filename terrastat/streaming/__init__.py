"""Structured Streaming versions of the polling jobs.

Each stream reads delivery files as they land in a folder, in landing order,
and reuses the batch operators inside ``foreachBatch``. Progress is kept in
a checkpoint folder, so a restarted query resumes at the next unprocessed
delivery; every sink is idempotent, so a replayed micro-batch changes
nothing.
"""
