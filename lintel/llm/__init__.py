"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Each module implements one
operator:

- `quality`: rule-based filtering
- `lines`, `jaccard`, `embeddings`: near-duplicate detection for lines, documents and vectors
- `secrets`: credential detection and redaction
- `templates`: main content extraction from web pages
- `token_counts`, `pieces`: token counting, encoding and decoding
- `packing`, `sharding`: sequence packing and sharding for training

`queries` applies them to the tables in a directory. Nothing else in lintel depends on this package.
"""

from lintel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
