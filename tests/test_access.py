"""Table use read from query texts, and the effect of weather on sales, on made-up rows."""

import datetime as dt

import numpy as np
import pytest

from curbside.plans.access import tables_named
from curbside.plans.weather import SALES_CAUSES, sales_effect

DAY = dt.datetime(2022, 8, 1)


def test_tables_named_in_query_texts(spark):
    texts = ["SELECT * FROM a.Orders o JOIN b USING (id) -- from hidden\nWHERE x = 'from it''s' AND y IN (select 1 from\n c)",
             "DELETE FROM a.orders; /* join d */ INSERT INTO e SELECT * FROM /* why */ f",
             "ALTER TABLE IF EXISTS g ADD COLUMN h int", "CREATE TABLE IF NOT EXISTS i CLONE j", "update g set h = 'unclosed from k",
             "TRUNCATE TABLE g", "select '--' from l", "x_from m, from 'n' o", None]
    rows = [("u", "SUCCESS", "Q", t, DAY + dt.timedelta(hours=i)) for i, t in enumerate(texts)]
    rows += [("u", "FAIL", "Q", "select 1 from z", DAY), ("u", "SUCCESS", "SHOW", "show x from z", DAY)]
    queries = spark.createDataFrame(rows, "user_name string, execution_status string, query_type string, query_text string, start_time timestamp_ntz")
    got = {r.table_name: (r.reads, r.changes, r.last_access.hour) for r in tables_named(queries).collect()}
    assert got == {"a.orders": (1, 1, 1), "b": (1, 0, 0), "c": (1, 0, 0), "e": (0, 1, 1), "f": (1, 0, 1), "g": (0, 3, 5),
                   "i": (0, 1, 3), "j": (1, 0, 3), "l": (1, 0, 6)}


def test_sales_effect_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    rows = []
    for city in ("fit", "few", "same", "flat"):
        x = rng.normal([60, 0.3, 12], [15, 0.2, 5], (3 if city == "few" else 200, 3))
        if city == "same":
            x[:, 2] = 2 * x[:, 0] + 1
        y = np.full(len(x), 7.0) if city == "flat" else x @ [3, -40, 1.5] + 500 + rng.normal(0, 20, len(x))
        rows += [(city, "c", *map(float, a), float(b)) for a, b in zip(x, y, strict=True)]
    rows += [("fit", "c", None, 1.0, 1.0, 1e6), ("none", "c", None, 1.0, 1.0, 1e6)]
    data = spark.createDataFrame(rows, ["city_name", "country_desc", *SALES_CAUSES, "daily_sales"])
    got = {r.city_name: r for r in sales_effect(data).collect()}
    own = np.array([r[2:] for r in rows if r[0] == "fit" and r[2] is not None])
    design = np.column_stack([np.ones(len(own)), own[:, :3]])
    want, left, *_ = np.linalg.lstsq(design, own[:, 3])
    r = got["fit"]
    assert [r.intercept, *[r[c] for c in SALES_CAUSES.values()]] == pytest.approx(want)
    assert r.r_squared == pytest.approx(1 - left[0] / ((own[:, 3] - own[:, 3].mean()) ** 2).sum())
    assert [got[c].days for c in ("few", "same", "none")] == [3, 200, 0]
    assert all(got[c].intercept is None and got[c].r_squared is None for c in ("few", "same", "none"))
    assert got["flat"].intercept == pytest.approx(7) and got["flat"].r_squared is None
