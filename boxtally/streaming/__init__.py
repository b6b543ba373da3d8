"""Streaming jobs that incrementally update tables as data arrives.

None uses a watermark, because a box score may arrive weeks late and must still be processed.
"""
