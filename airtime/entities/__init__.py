"""Parsing and validation rules for views, profiles, revenue and inventory messages."""
