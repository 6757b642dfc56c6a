"""Operators that turn web pages, documents and conversations into training data for language models.

A documents table has an integer `doc_id` and a string `text`. Both are nullable and duplicate rows are allowed.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
