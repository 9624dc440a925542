"""Structured Streaming jobs for bedside monitor readings and charted vital signs."""
