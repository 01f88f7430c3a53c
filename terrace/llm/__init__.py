"""Operators for preparing language-model training data at scale.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables and ``corpus_pipeline`` (beside the package) chains them.
Nothing else in the library imports this subpackage.
"""
