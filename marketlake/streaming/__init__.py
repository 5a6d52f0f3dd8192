"""Structured Streaming jobs for polled minute bars and the bar topic."""
