"""plans of marketlens."""
