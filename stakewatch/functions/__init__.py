"""Shared column expressions for event time, monetary amounts and strict JSON type checking."""
