"""Operators that turn a corpus of documents into training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, null text is treated as empty, and other columns are ignored regardless of name. Results
keyed by ``doc_id`` exclude rows where it is null, while filters pass those rows through. Nothing
else in the library depends on this package.
"""
