"""Streaming jobs that keep tables up to date from a feed of files.

Each job takes a stream and a directory for its tables and checkpoint, and returns the stored
result. It processes the available data and stops or, if ``every`` is set, keeps running at that
trigger interval. Calling it again with the same directory resumes from the checkpoint. No job uses
a watermark: reports are revised months after the event, and late data must never be dropped.
"""
