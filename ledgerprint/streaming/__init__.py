"""Structured Streaming jobs: trigger inbox intake, event intake and statement publishing."""
