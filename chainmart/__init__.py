"""Supply chain and commercial analytics on Spark: transforms raw text extracts into validated, typed models."""

__version__ = "0.1.0"
