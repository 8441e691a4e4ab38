"""Operators that prepare transcripts and web text as training data for language models.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column and returns a DataFrame;
other columns are ignored.  Null text counts as empty.  ``queries`` applies each operator to a
folder of tables.
"""
