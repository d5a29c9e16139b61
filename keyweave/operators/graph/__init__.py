"""Operators on friendship graphs.

They share two edge list schemas, both free of nulls, duplicates and self-loops (see ``edges``):

* *pairs* ``(a, b)`` with ``a < b``: undirected edges, one row per friendship;
* *arcs* ``(id, friend)``: directed edges, one row per direction.
"""
