"""Batch jobs that read warehouse tables, apply the models and write the results."""
