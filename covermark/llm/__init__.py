"""Preparing text corpora for language-model training.

Each module holds one operation on documents, pages or vectors; ``jobs`` applies
them to the tables of a folder. An operation selects the columns it needs, so
other columns of its input, whatever their names, neither matter nor get lost in
the stages that return whole documents.
"""
