"""Structured Streaming feeds, jobs, sinks and streaming versions of the operators."""
