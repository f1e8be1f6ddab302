"""Readers for landed trip files, the zone lookup, code lists and stored tables."""
