"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns) or of pages; ``queries`` applies them to
the tables of a folder.
"""
