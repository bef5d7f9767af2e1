"""operators of marketlens."""
