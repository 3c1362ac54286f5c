"""Operators that prepare text for language-model training, one module each.

Every operator takes and returns DataFrames; ``queries`` applies them to the
landed ``documents`` and ``pages`` tables. Nothing else in the library imports
this subpackage.
"""
