"""Validation rules, the quality gate, data profiling and monitors."""
