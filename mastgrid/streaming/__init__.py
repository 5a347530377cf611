"""Structured Streaming jobs over the live tower feed and the live speed tests."""
