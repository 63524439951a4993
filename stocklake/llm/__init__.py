"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries``
applies them to whole tables.  Nothing else in the library imports this
subpackage.
"""
