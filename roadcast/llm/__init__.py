"""Operators that turn a raw text corpus into training data.

| Module | Purpose |
| --- | --- |
| `quality` | Scores documents against a trusted set and applies length and repetition rules. |
| `url_filter` | Filters URLs using rules and a blocklist of any size. |
| `decontamination` | Finds documents that contain benchmark items, even if reordered. |
| `line_dedup` | Removes lines that are duplicated across many documents. |
| `simhash` | Clusters near-duplicates and keeps one document per cluster. |
| `licences` | Detects licence texts and notices. |
| `sharding` | Splits a corpus into shards of equal byte size. |
| `mixing` | Upsamples and downsamples sources to match target weights. |
| `token_counts` | Counts tokens using greedy word-piece tokenization. |
| `language` | Identifies a document's language from its text, markup and host. |

Documents are rows with an integer `doc_id` and a `text`. All operators follow the same rules:

- A document is identified by its id and text together. Ids may be null or non-unique; rows that
  match on both are duplicates of the same document.
- Extra columns are allowed. When an operator passes them through, a result column overwrites any
  input column with the same name.
- Texts are never truncated and may contain invalid UTF-8.
- Empty input produces an empty result.
"""
