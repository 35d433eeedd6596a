"""Products most alike by their users, with and without users who hold nearly everything."""

import os
import random

import pytest

from streamloom.jobs import carts
from tests.conftest import assert_same


@pytest.mark.parametrize("folder, many", [("sf0.01", 1000), ("sf0.01", 5), ("odd", 2)])
def test_matches_sql(spark, data_root, folder, many):
    base = os.path.join(data_root, folder)
    assert_same(carts.also_added_products(spark, base, many=many), base, carts.ALSO_ADDED_PRODUCTS_SQL)
