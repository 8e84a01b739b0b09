"""Operators that prepare text corpora and embeddings for language model training.

| Task | Module |
| --- | --- |
| Count tokens | `token_counts` |
| Encode and decode with byte-pair merges | `bpe` |
| Write token ids to searchable files | `token_store` |
| Identify languages | `language` |
| Score quality | `quality` |
| Find near-duplicates | `simhash` |
| Join documents on their shared shingles | `jaccard` |
| Rank documents for queries | `lexical_search` |
| Mix sources to target weights | `mixing` |
| Split a corpus into balanced shards | `sharding` |
| Run approximate or exact vector search | `collision_search`, `pivot_search` |
| Quantize vectors to compact codes | `vector_codes` |

Operators read only the columns listed in their docstrings, so extra input columns cannot collide
with output columns. `queries` applies each operator to a directory of tables.
"""
