"""Text corpus preprocessing for language-model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and return it
with result columns added. An input column with the same name as a result column is replaced; all
others pass through unchanged, regardless of name. Empty input produces empty output.
"""
