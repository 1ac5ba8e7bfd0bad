"""File-based batch jobs that are safe to rerun."""
