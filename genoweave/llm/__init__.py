"""Text and vector operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them with
their production settings to the stored tables, and ``corpus_pipeline`` at the
top of the repository chains five of them.  Nothing outside this package
imports it.
"""
