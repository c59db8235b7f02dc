"""Batch jobs: silver tables, gold views, reports and message-log checks."""
