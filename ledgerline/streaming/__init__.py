"""Structured Streaming forms of the jobs.

Each ``start_*`` function reads a landing folder as a stream, applies the
same column expressions as the batch job, keeps its state in a checkpoint
folder and writes to a keyed table (or a file log). Restarting with the
same checkpoint resumes where the last run stopped; keyed-table writes use
the micro-batch id as the batch id, so a replayed micro-batch changes
nothing.
"""
