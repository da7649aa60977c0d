"""Operators that prepare a text corpus for language model training.

| Module            | Operator                                                       |
| ----------------- | -------------------------------------------------------------- |
| `site_templates`  | Main text extraction from web pages, removing site boilerplate |
| `language`        | Language identification by rank-order n-gram profiles          |
| `toxicity`        | Toxicity scores from a weighted finite-state grammar           |
| `simhash`         | Near-duplicate texts, by SimHash with a pigeonring filter      |
| `embedding_dedup` | Near-duplicate vectors, by a subspace pigeonhole join          |
| `class_lm`        | Log probabilities and perplexity from a class-based bigram     |
| `inner_products`  | Exact top-k search by inner product                            |
| `mixing`          | Mixing sources to target weights, in packed and sharded blocks |
| `bpe`             | Byte-level BPE encoding and decoding                           |
| `token_counts`    | Token counts without shuffling tokens                          |

`queries` binds each operator to a directory of tables. The rest of the library does not depend on
this package.
"""
