"""Quality-gated retail reporting on Spark: validate and clean exports, then publish valid data."""

__version__ = "0.1.0"
