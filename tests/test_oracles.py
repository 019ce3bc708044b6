import math
from pathlib import Path

import duckdb
import pytest

import fairprice.operators as ops
from fairprice.plans import jobs

SQL_DIR = Path(ops.__file__).parent / "sql"
TABLES = ["currency_catalogue", "rate_snapshots", "model_registry"]


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9) if math.isfinite(v) else v
        return v
    return sorted(tuple(cell(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    want = _duck(root).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    df = getattr(jobs, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    assert _norm(got) == _norm(want)


def test_report_is_ordered(spark, tiny):
    rows = jobs.fx_rate_report(spark, tiny).collect()
    keys = [(r["realm"], r["league"], r["src"], r["dst"]) for r in rows]
    assert keys == sorted(keys)
