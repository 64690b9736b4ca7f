"""Operators that prepare text for language-model training, one module each.

Every operator takes and returns DataFrames; ``jobs`` applies them to a tables
folder.  Nothing else in the package imports this subpackage.
"""
