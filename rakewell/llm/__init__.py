"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and archives.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and null IDs sort last.
* Rows with the same ID and text are treated as one document and all get the same result. Rows with
  the same ID but different text are distinct documents, ordered by a hash of the text.
* Other columns pass through unchanged, unless a result column of the same name overwrites them.
* Empty input produces an empty result with the usual output schema.
"""
