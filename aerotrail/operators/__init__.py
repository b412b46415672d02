"""Reusable distributed operators that Spark does not provide directly."""
