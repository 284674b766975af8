"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare or identify documents.
:mod:`signalmill.llm.jobs` applies them to a stored table. Nothing else in signalmill depends on this package.
"""
