"""Lazy DataFrame-to-DataFrame reports over the typed tables."""
