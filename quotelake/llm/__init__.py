"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

The rest of the library does not depend on this package. Its operators share these conventions:

- IDs may be null or duplicated. Each input row is a separate document, except where IDs are used to match versions.
- Null text is treated as an empty string, and texts are always processed in full.
- Reporting operators return the ID and their own output columns. Pass-through operators preserve every input
  column, regardless of its name, and overwrite only their documented output columns.
"""
