"""Operators that turn raw text into language-model training data.

Each module holds one operator as functions on DataFrames; ``jobs`` applies
them to whole tables with the settings used in production.
"""
