"""Batch jobs that read and write the stores. Each is safe to rerun after an interruption."""
