"""Training corpus preparation: text extraction, language identification, deduplication, mixing and tokenization.

Operators read the `doc_id` and `text` input columns and ignore all others, regardless of name. Operators that filter
documents return complete rows. A word is a sequence of characters other than ASCII whitespace. The rest of
the library does not depend on this package.
"""
