"""Structured Streaming jobs that keep the facts and the monthly report current."""
