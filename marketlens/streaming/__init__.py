"""streaming of marketlens."""
