"""Structured Streaming jobs that update tables incrementally between the monthly reloads.

They share the batch jobs' interface. Each processes the data available in ``source`` and returns the table it
maintains; rerunning with the same ``target`` resumes from the checkpoint. None uses a watermark, because
official statistics are revised months later and late revisions must never be dropped.
"""
