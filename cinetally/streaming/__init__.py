"""Structured Streaming jobs.

Votes can arrive years late and must still be counted, so these jobs do not set a watermark. Every sink
is idempotent: replaying a micro-batch after a failure produces the same stored rows.
"""
