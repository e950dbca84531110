"""Text corpus preprocessing for language model training.

``html_text``      main text extraction from web pages using composite text density
``url_filter``     host and path allowlists and blocklists, matched by hash prefix
``language``       language identification using calibrated sparse logistic regression
``quality``        quality rules with votes weighted by estimated accuracy
``pii``            PII detection and redaction using boosted trees
``line_dedup``     removal of lines duplicated across many documents
``jaccard_join``   exact grouping of near-duplicate texts using a metric-space join
``vector_dedup``   grouping of near-duplicate embeddings using a pivot-permutation index
``mixing``         sampling rates that rebalance domains to their target weights
``tokenizer``      SentencePiece n-best encoding and decoding
``queries``        queries that run each operator on a directory of tables

Operators that add columns pass through all input columns, whatever their names, except that an output
replaces an input of the same name. Duplicate rows are preserved unless the operator's purpose is to merge
them. The rest of tillframe does not depend on this package.
"""

from tillframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
