"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  ``jobs`` holds the runnable queries over a data folder.
"""
