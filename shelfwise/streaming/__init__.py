"""Structured Streaming loads: message log to bronze, bronze to silver, live views."""
