"""Operators that prepare text for language-model training: filtering, deduplication, scans, packing.

Every operator takes and returns DataFrames and works on whole texts.  ``queries`` holds ready-made
jobs of the form ``job(spark, folder)`` over a folder of Parquet tables.
"""
