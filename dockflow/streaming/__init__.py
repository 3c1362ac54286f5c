"""Structured Streaming: watermarks, output modes, micro-batch sinks and the jobs."""
