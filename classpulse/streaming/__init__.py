"""Structured Streaming versions of the event cleaning and launch counting."""
