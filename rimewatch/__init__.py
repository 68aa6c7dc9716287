"""Temperature and data-quality monitoring of plant telemetry on Spark."""

__version__ = "0.1.0"
