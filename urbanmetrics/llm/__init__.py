"""Operators and queries that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Each operator is one
module with a general interface; :mod:`urbanmetrics.llm.queries` applies the
operators to whole tables.
"""
