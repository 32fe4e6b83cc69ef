"""Lightweight statistical models that detect or repair errors missed by rule-based validation."""
