"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``, plus ``source`` and
``lang`` where documented. All operators follow these rules, in addition to their own docstrings:

- Null text is treated as empty, and text is never truncated.
- Invalid UTF-8 bytes do not cause errors; tokenizers see the replacement character instead.
- A null ``source`` or ``lang`` is treated as a distinct value.
- Extra columns may have any name. They are ignored or passed through, and are overwritten only if
  their name matches an output column.
- Empty input returns an empty result with the usual schema.
- Results do not depend on partitioning. Intermediate tables are written to the shared directory.

``queries`` applies each operator to a directory of tables. The rest of the library does not import
this package.
"""
