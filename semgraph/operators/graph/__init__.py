"""Operators for querying, traversing, analyzing and updating property graphs."""
