"""Shared storage utilities: small files, scratch tables and atomic commits."""
