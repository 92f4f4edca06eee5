"""Structured Streaming jobs: requests validated and assessed as they land, and the census comparison
kept current as edited footprints arrive."""
