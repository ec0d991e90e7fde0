"""Scheduler entry points for jobs that span multiple layers."""
