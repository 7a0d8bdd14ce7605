"""Structured Streaming forms of the jobs: stateful processors, stream jobs, sinks and bounded replay."""
