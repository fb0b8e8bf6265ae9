"""Preparing text corpora for language-model training: counting, scanning, de-duplicating, scoring, packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns are
ignored, whatever their names) and returns a DataFrame.  ``queries`` applies the
operators to the tables of a data folder.
"""
