"""Structured Streaming jobs that incrementally update tables from live feeds.

Records can arrive weeks late and backlog has no age limit, so no job uses a watermark or drops a
row. Late data corrects the stored result, which is independent of micro-batch boundaries.
"""
