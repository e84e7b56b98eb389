"""Incremental forms of the jobs with Structured Streaming.

Every stream writes through ``foreachBatch``: a micro-batch is deduplicated
on its key, anti-joined with the keys already in the target table (so a batch
replayed after a failure adds nothing twice), split into good and quarantined
rows, and appended.  The checkpoint location records source offsets, so a
stopped stream resumes from the last committed batch.
"""
