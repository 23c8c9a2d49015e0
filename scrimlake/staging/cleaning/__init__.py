"""Cleaning, type casting and validation rules for each raw record type."""
