"""Reusable relational building blocks: ranking, line aggregates, integrity checks, maintenance, sampling."""
