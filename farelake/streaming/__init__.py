"""Streaming jobs that update tables as files and trips arrive, exactly once across restarts."""
