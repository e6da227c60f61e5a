"""Preparing text corpora for training: filtering, deduplication, decontamination, tokens and shards.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an
operator says otherwise, a null text counts as an empty one, repeated rows and
repeated ids count as separate documents, and further columns pass through.
"""
