"""Structured Streaming jobs that keep demand roll-ups current as bills arrive."""
