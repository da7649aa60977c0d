"""Readers and writers. Paths can point to any file system accessible to Spark."""
