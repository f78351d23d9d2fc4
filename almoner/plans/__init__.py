"""Runnable jobs: each report as a function of (spark, folder), and the batch
jobs that write new table versions, quarantine tables and audit tables."""
