"""Structured Streaming jobs, topic transports, sinks and runners."""
