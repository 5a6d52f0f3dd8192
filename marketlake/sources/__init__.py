"""Readers of landed tables, staging writers and the warehouse layout."""
