"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to whole tables and returns compact per-row results.
"""
