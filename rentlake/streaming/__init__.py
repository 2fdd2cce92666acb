"""Structured Streaming jobs that update tables incrementally as listing rows arrive.

Each job takes a stream of listing rows and returns a stream writer; the caller sets a trigger and calls ``start()``.
A restarted job resumes from its checkpoint, and replaying a batch is idempotent. Snapshots can arrive weeks late and
must still be processed, so no job uses a watermark.
"""
