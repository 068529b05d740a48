"""Preparing text, conversations, web pages and vectors as training data."""
