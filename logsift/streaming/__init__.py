"""The keyword jobs as Structured Streaming queries over arriving log lines."""
