"""Summaries, entities and diagnosis codes for clinical notes."""
