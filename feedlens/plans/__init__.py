"""plans of feedlens."""
