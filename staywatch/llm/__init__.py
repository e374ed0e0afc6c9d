"""Operators that prepare text for language-model training.

They stand apart from the hospital jobs: nothing else in the library imports
this package.  Each module holds one operator with its own general interface;
``jobs`` applies each of them to the tables of a folder.
"""
