"""Structured Streaming: message topics and restart-safe micro-batch loaders."""
