"""Readers: named tables, monthly trip files, file inventories and zone lookup CSVs."""
