"""Operators that turn a web crawl into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a ``url``
and ``html``. Every operator selects its required columns first, so extra input columns cannot
collide with its internal ones. Empty input produces an empty result.
"""
