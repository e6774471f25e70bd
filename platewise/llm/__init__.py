"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenization.

A document table has an integer ``doc_id`` column and a ``text`` column, and may have others. Operators that add
columns overwrite existing columns of the same name and pass the rest through. ``queries`` binds each operator to
the tables in an input folder. Nothing else in the library depends on this package.
"""
