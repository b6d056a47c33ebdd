"""Structured Streaming jobs that keep the layered tables current."""
