"""Sinks: named document files under run-date folders, with a manifest of what was written."""
