"""Lazy DataFrame operators: filters, aggregates, windows, graph and sketch steps."""
