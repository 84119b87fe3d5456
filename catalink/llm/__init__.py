"""Operators for preparing training text at scale: counting, screening, joining, scoring and encoding."""
