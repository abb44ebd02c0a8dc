"""Structured Streaming jobs. Each builder returns unstarted writers; ``run`` starts them."""
