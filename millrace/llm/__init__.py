"""Text preprocessing for language-model training: filtering, deduplication, scanning, mixing, packing and archiving.

Operators take a DataFrame of documents with at least `doc_id` and `text`, and follow these conventions:

- Null text is treated as an empty string, empty input yields empty output, and text is always processed in full.
- Other columns are ignored or passed through. An input column with the same name as an output column is overwritten.
- Intermediate results are checkpointed to `spark.checkpoint.dir`, so jobs tolerate executor loss.

Nothing else in the library depends on this package.
"""
