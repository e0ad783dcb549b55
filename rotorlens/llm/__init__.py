"""Preprocessing of text, conversations and embeddings for language model training.

Nothing else in the library imports this subpackage. See its README for an overview of the modules.
"""
