"""Machine learning models.

The prediction entry points train on rows before a cutoff date and score later rows, returning predictions alongside
actuals for evaluation. Fitted models and segment centroids are persisted for scoring new rows.
"""
