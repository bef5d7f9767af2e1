"""sources of marketlens."""
