"""Batch jobs that write their results to a store. Each is safe to interrupt and rerun."""
