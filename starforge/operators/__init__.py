"""Relational operators, dense keys, constraint checks, components and sampling."""
