"""Batch jobs that read and write directories. Each job returns a report of its metrics."""
