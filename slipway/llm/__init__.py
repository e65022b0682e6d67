"""Text corpus preparation for language model training.

Documents are rows with `doc_id` (long) and `text` columns. Nothing else in the library depends on this
package. See its README for an overview.
"""
