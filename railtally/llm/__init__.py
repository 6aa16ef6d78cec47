"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` if they compare documents.
Null text is treated as empty. Other columns pass through unless an output column of the same name
overwrites them. Nothing else in railtally depends on this package.
"""
