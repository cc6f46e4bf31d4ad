"""Structured Streaming jobs: the match stream job and the shop event stream."""
