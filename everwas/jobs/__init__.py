"""Batch jobs that modify warehouse tables. Each job is safe to rerun after an interruption."""
