"""Readers for the landed feeds, the results archive and the lookups, and the sinks."""
