"""Structured Streaming forms of the jobs: file-stream sources, end-of-input
markers for bounded replays, exactly-once sinks and event-time state."""
