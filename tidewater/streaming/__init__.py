"""Structured Streaming jobs over the trip-event topic and over arriving trip files."""
