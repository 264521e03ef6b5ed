"""Price responses agree with a plain least-squares fit that has a column for every store and week."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from demandcast.plans import demand
from demandcast.plans.inputs import open_tables, priced_panel
from tests.oracle import values_equal


def plain_fit(rows) -> float | None:
    stores = {s: i for i, s in enumerate(sorted({r.store_id for r in rows}))}
    weeks = {w: i for i, w in enumerate(sorted({r.week_start for r in rows}))}
    constants = np.zeros((len(rows), len(stores) + len(weeks)))
    for i, r in enumerate(rows):
        constants[i, stores[r.store_id]] = constants[i, len(stores) + weeks[r.week_start]] = 1
    x, y = (np.log([r[c] for r in rows]) for c in ("unit_price", "qty"))
    x = x - constants @ np.linalg.lstsq(constants, x, rcond=None)[0]
    return float(x @ y / (x @ x)) if x @ x >= demand.LEAST_VARIATION else None


@pytest.mark.parametrize("rows_per_part", [demand.ROWS_PER_PART, 20])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_price_response(spark, request, monkeypatch, tables, rows_per_part):
    monkeypatch.setattr(demand, "ROWS_PER_PART", rows_per_part)
    data_dir = request.getfixturevalue(tables)
    products = defaultdict(list)
    for row in priced_panel(open_tables(spark, data_dir)).collect():
        if 0 < row.qty < math.inf and 0 < row.unit_price < math.inf:
            products[row.product_id].append(row)
    found = {r.product_id: r for r in demand.price_elasticity(spark, data_dir).collect()}
    assert found.keys() == products.keys()
    assert any(r.elasticity is not None for r in found.values())
    for product, rows in products.items():
        got = found[product]
        assert (got.weekly_rows, got.stores) == (len(rows), len({r.store_id for r in rows}))
        assert values_equal(got.elasticity, plain_fit(rows), rel=1e-6), product
