"""Reusable relational operators the marketplace models are composed from."""
