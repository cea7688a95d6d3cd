"""Operators that turn raw documents into training data for language models.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a folder.  Nothing else in the library
imports this subpackage.
"""
