"""Preparing text corpora for language-model training.

Operators take and return DataFrames; ``tillstar.llm.jobs`` has one
``(spark, folder)`` job per operator.
"""
