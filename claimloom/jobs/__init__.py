"""Restartable batch jobs that incrementally update the warehouse tables for each release."""
