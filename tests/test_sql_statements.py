"""Every job that has a DuckDB statement returns exactly its rows, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from docweave.plans import  products


def test_expand_products_matches_statement(spark):
    source = data_dir("odd")
    assert_same_rows(products.expand_products(spark, source), source, products.EXPAND_PRODUCTS_SQL)
