"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Nothing else in the library depends on this package.
"""
