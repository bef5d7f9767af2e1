"""functions of marketlens."""
