"""Preparation of language-model training data on Spark.

Each module holds one operator that works on any DataFrame with the columns it
names; :mod:`tillroll.llm.queries` applies them to whole tables in a folder.
"""
