"""Training-data preparation for language models: cleaning, de-duplication, scoring, packing and tokens.

Every operator takes a DataFrame with an id column and a text column (``doc_id`` and ``text`` unless told
otherwise). A null text counts as empty, other columns are ignored unless the operator says that it keeps them,
and an empty table gives an empty result of the same columns.
"""
