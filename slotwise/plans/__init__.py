"""Batch jobs that read sheets and maintain ``Warehouse`` tables. Each is safe to rerun after an interruption."""
