"""Numpy and Arrow helpers that work on one bounded batch inside a task."""
