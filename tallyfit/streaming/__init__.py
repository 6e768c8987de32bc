"""Structured Streaming jobs that incrementally update totals, tables and models as files arrive.

Each job takes a streaming DataFrame and a directory, and returns a writer; the caller sets the trigger and starts it.
The directory holds both the job's checkpoint and its output. Restarting the job with the same directory
resumes from the checkpoint without double-counting any rows.
"""
