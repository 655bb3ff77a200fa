"""streaming of feedlens."""
