"""Audit incoming and stored data for quality issues that would fail a load or be masked by cleaning."""
