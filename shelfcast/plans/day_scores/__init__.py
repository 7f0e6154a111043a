"""Decoding and evaluation of the day scores produced by order models."""
