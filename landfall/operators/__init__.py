"""Reusable DataFrame operators. Each one is a composition of built-in Spark operations."""
