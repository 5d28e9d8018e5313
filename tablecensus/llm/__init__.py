"""Preparing text corpora for language-model training: filters, scans,
near-duplicate removal, mixing, packing and token files.

Each module holds one operator with its own general interface;
:mod:`tablecensus.llm.queries` applies them to a folder of tables.
"""
