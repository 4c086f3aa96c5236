"""Batch jobs that read committed warehouse tables and commit new versions."""
