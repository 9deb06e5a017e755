"""Batch jobs that write the layers and keep them up to date."""
