"""Domain-agnostic DataFrame operators for keys, constraints, skew handling and graphs."""
