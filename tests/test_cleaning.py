import pytest
from tasador.operators import cleaning as C
from tasador.plans import jobs


def test_audit_laws(spark, sf001):
    rows = jobs.cleaning_audit(spark, sf001).orderBy("step").collect()
    left = [r["rows_left"] for r in rows]
    assert all(a >= b for a, b in zip(left, left[1:]))
    assert sum(r["removed"] for r in rows) == left[0] - left[-1]


def test_dedupe_is_idempotent(spark, sf001):
    clean = jobs.clean_listings(spark, sf001)
    again = C.dedupe_reposts(C.dedupe_first(clean))
    assert again.count() == clean.count()
