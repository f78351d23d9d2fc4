"""Structured Streaming versions of the intake, sign-up and totals jobs."""
