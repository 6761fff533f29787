"""Load, validate, model and analyse monthly cab-trip records with Spark."""

__version__ = "0.1.0"
