"""Idempotent jobs that write to warehouse tables. All are safe to rerun, even after a crash."""
