"""Continuous intake: delivered files and pulls merged as they arrive."""
