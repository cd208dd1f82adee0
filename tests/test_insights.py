"""Reports on customers, files and columns equal counting everything by hand on a small star."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starloom.operators.clean import clean_sales
from starloom.operators.star import Star
from starloom.plans import analytics, customers, reports
from starloom.plans.lenient import lenient_star
from starloom.sources.warehouse import stored


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/ventas_raw.parquet")


@pytest.fixture(scope="module")
def star(raw):
    return Star(**{name: stored(table, f"insights-{name}") for name, table in lenient_star(raw).tables().items()})


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_customers_equal_comparing_all(spark, star):
    # Invented spellings beside the stored customers.
    extra = ["A|B|C", "AB|B|C", "B|B|C", "||", "|", "|x|", "AXX|B|C", "ACME|MÁLAGA|SPAIN", "ACME|MALAGA|SPAIN", "ACMEE|MALAGA|SPAIN "]
    ids = sorted(r.cliente_id for r in star.dim_cliente.collect())[:150] + extra
    known = spark.createDataFrame([(i,) for i in ids], "cliente_id string")
    got = customers.similar_customers(Star(**{**star.tables(), "dim_cliente": known})).collect()
    lines = Counter(r.cliente_id for r in star.fact_ventas.select("cliente_id").collect())
    want = set()
    for a, b in combinations(sorted(set(ids)), 2):
        if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
            want.add((a, b, distance(a, b), lines[a], lines[b]))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_rolling_customers_stay_near_the_exact_numbers(star):
    days = stored(customers.daily_customers(star), "insights-days")
    seen = defaultdict(set)
    for r in star.fact_ventas.join(star.dim_fecha, "fecha_key").select("fecha", "cliente_id").collect():
        seen[r.fecha].add(r.cliente_id)
    got = customers.rolling_active_customers(days).collect()
    assert {r.fecha for r in got} == set(seen)
    for r in got:
        for n in (7, 30, 365):
            exact = len(set().union(*[c for day, c in seen.items() if 0 <= (r.fecha - day).days < n]))
            assert abs(r[f"customers_{n}"] - exact) <= 0.08 * exact
    total = len(set().union(*seen.values()))
    assert abs(customers.active_customers(days, "2000-01-01", "2100-01-01").first().customers - total) <= 0.08 * total


def test_sales_change_drivers(star):
    products = {r.producto_key: r.productline for r in star.dim_producto.collect()}
    sales, amount = defaultdict(int), defaultdict(int)
    for r in star.fact_ventas.collect():
        year = r.fecha_key // 10000
        sales[r.producto_key, year] += r.sales
        amount[r.producto_key, year] += r.quantityordered
    want = defaultdict(lambda: [0.0] * 7)
    for line, year in {(products[p], y) for p, y in sales}:
        if any(products[p] == line and y == year - 1 for p, y in sales):
            row = want[line, year]
            for p in products:
                s, ps, q, pq = sales.get((p, year)), sales.get((p, year - 1)), amount.get((p, year)), amount.get((p, year - 1))
                if products[p] != line or s is None and ps is None:
                    continue
                row[0] += float(s or 0)
                row[1] += float(ps or 0)
                if ps is None:
                    row[2] += float(s)
                elif s is None:
                    row[3] -= float(ps)
                elif q > 0 and pq > 0:
                    row[4] += (q - pq) * float(ps) / pq
                    row[5] += q * (float(s) / q - float(ps) / pq)
                else:
                    row[6] += float(s - ps)
    got = {(r.productline, r.anio): [float(v) for v in r[2:]] for r in reports.sales_change_drivers(star).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=0.01) for k in want)


def test_segments_read_the_facts_once(star):
    assert not set(star.fact_ventas.inputFiles()) & set(analytics.rfm_features(star).inputFiles())


def test_classifier_reads_the_facts_once(star):
    assert not set(star.fact_ventas.inputFiles()) & set(analytics.dealsize_classifier(star).inputFiles())


def test_customer_rests_carry_numbers_and_come_from_many_tasks(star, monkeypatch):
    kept = {}
    monkeypatch.setattr(customers, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    monkeypatch.setattr(customers, "CUSTOMERS_PER_TASK", 50)
    customers.similar_customers(star)
    rests = kept["customer-rests"]
    assert set(dict(rests.dtypes).values()) == {"bigint"} and len(rests.inputFiles()) > 1
