"""sources of feedlens."""
