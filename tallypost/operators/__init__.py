"""Generic DataFrame transformations with no message-specific logic.

All of them assume skewed input: a single key or duplicated row may make up a large share of the data.
"""
