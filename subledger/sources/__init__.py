"""Readers and typed landings of the three delivered sources."""
