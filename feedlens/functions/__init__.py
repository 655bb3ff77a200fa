"""functions of feedlens."""
