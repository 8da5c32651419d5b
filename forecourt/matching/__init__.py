"""Fuzzy matching and entity resolution for misspelled values and duplicate customers."""
