"""Market reports and repairs over stored sales, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeledger import schemas
from gradeledger.functions.text import fold_accents
from gradeledger.plans import market_jobs as M
from gradeledger.plans import reference_sql as R
from gradeledger.plans import sales_jobs
from gradeledger.sources import tables

from conftest import duck_rows, scale_dir, spark_rows

CASES = [(sales_jobs.accent_gate, R.ACCENT_GATE), (M.card_id_repair, R.CARD_ID_REPAIR), (M.card_market_value, R.CARD_MARKET_VALUE)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert spark_rows(job(spark, scale_dir(scale))) == duck_rows(sql, scale_dir(scale))


def test_accents_and_case_are_folded(spark):
    texts = ["Émile_PSA", "Émile_psa", "emile_psa", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fold_accents(F.col("t"))).collect()]
    assert got == ["emile_psa"] * 3 + ["", None]


def _latest_hits(pages):
    """Per item key the hit seen last, by a plain loop over the landings."""
    latest = {}
    for p in pages:
        try:
            body = json.loads(p.body) if p.status == 200 else None
        except (TypeError, ValueError):
            continue
        for pos, hit in enumerate((body.get("hits") or []) if isinstance(body, dict) else []):
            if isinstance(hit, dict) and isinstance(hit.get("itemId"), str):
                order = (p.fetched_at, p.query_idx, p.page, pos)
                key = hit["itemId"].lower()
                if key not in latest or order > latest[key][0]:
                    latest[key] = order, hit
    return latest


def test_changes_are_those_of_the_latest_hit(spark):
    folder = scale_dir("sf0.01")
    latest = _latest_hits(tables.search_pages(spark, folder).collect())
    got = {r.itemId: r for r in M.stored_sale_changes(spark, folder).collect()}
    checked = 0
    for sale in tables.stored_sales(spark, folder).collect():
        order, hit = latest.get(sale.itemId.lower(), (None, {}))
        price = hit.get("price")
        if isinstance(price, (int, float)) and not isinstance(price, bool):
            price = Decimal(str(price)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            found = got[sale.itemId].new_price if sale.itemId in got else None
            assert found == (price if price != sale.price else None)
            checked += 1
        if sale.itemId in got:
            assert got[sale.itemId].seen_at == order[0]
    assert checked > 100


def _sales(spark, path, rows):
    """Stored sales made up for the test: card, grader, grade, day, price."""
    table = spark.createDataFrame(rows, "universalGemRateId string, gradingCompany string, condition_numeric double, date_normal date, price double")
    table.select(*[(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in schemas.SALES.fields]).write.parquet(f"{path}/stored_sales.parquet")
    return str(path)


def test_index_equals_a_plain_least_squares_fit(spark, tmp_path):
    random = np.random.default_rng(5)
    rows = [(f"card{random.integers(9)}", "psa", 9.0, dt.date(2024, int(random.integers(1, 8)), 3), float(random.integers(100, 9000)) / 100)
            for _ in range(80)]
    alone = [("other", "sgc", 8.0, dt.date(2025, 1, 1), 5.0), ("null", "psa", 9.0, dt.date(2023, 1, 1), 5.0), ("card1", "psa", 9.0, None, 5.0)]
    got = {r.month: (r["sales"], r["index"]) for r in M.price_index(spark, _sales(spark, tmp_path, rows + alone)).collect()}
    cards, months = sorted({r[0] for r in rows}), sorted({r[3].replace(day=1) for r in rows})
    design = np.zeros((len(rows), len(cards) + len(months)))
    for k, (card, _, _, day, _) in enumerate(rows):
        design[k, [cards.index(card), len(cards) + months.index(day.replace(day=1))]] = 1
    effects = np.linalg.lstsq(design, np.log([r[4] for r in rows]), rcond=None)[0][len(cards):]
    assert got.pop(dt.date(2025, 1, 1)) == (1, None)
    assert sorted(got) == months
    assert np.allclose([got[m][1] for m in months], 100 * np.exp(effects - effects[0]))


def test_index_of_no_sales_is_empty(spark, tmp_path):
    assert M.price_index(spark, _sales(spark, tmp_path, [])).collect() == []
