"""Tables updated incrementally from streams."""
