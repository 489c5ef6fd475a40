"""Exact per-brand amounts of the deals table, for checking the quantile estimates."""

from __future__ import annotations

import duckdb

import brute


def brand_amounts(root: str) -> dict:
    out = {}
    for brand, text in duckdb.sql(f"select brand, text from '{root}/deal_store.parquet'").fetchall():
        a = brute.amount(text)
        if brand != "NULL" and a is not None:
            out.setdefault(brand, []).append(a)
    return {b: sorted(v) for b, v in out.items()}
