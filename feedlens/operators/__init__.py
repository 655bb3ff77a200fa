"""operators of feedlens."""
