"""Structured Streaming jobs that keep tables current while raw feed rows arrive."""
