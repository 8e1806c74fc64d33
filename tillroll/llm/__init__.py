"""Text operators for preparing language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables of a data folder.
"""
