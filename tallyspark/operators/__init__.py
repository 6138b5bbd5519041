"""Operators: DataFrame functions over the canonical election tables."""
