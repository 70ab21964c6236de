"""Operators that prepare a text corpus for training language models.

A *document DataFrame* has columns ``doc_id bigint`` and ``text string``, plus ``source string``
where an operator requires it. Other columns are ignored or passed through unchanged, regardless of
name. Null text is treated as empty, and input text is never truncated. Words are delimited by ASCII
whitespace. Ids may be duplicated or null, and empty input produces an empty result.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only requires
retrying its running tasks.
"""
