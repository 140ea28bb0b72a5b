"""Operators that prepare a text corpus for LLM training. See this package's ``README.md``.

Document operators read only the ``doc_id`` and ``text`` columns, so other input columns cannot
collide with their internal column names.
"""
