"""Fitted models and iterative estimators. Like the operators, they take and return DataFrames."""
