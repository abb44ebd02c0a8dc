"""Batch and streaming fraud detection and game reporting for betting events."""

__version__ = "0.1.0"
