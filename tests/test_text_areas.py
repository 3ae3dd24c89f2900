import os
import re
import shutil

import pytest

from tasador.operators.cleaning import CLEAN_LISTINGS_SQL
from tasador.plans import jobs
from tasador.sources.tables import read_table
from tests.helpers import assert_same, duck_rows

MENTION = re.compile(r"(?<!\d)(?<!\d[.,])(\d{2,4})\s*(?:m2|m²|mts2|metros cuadrados)", re.I)


def plain(title, description):
    found = [float(x) for x in MENTION.findall(f"{title or ''} {description or ''}")]
    return len(found), found[0] if len(set(found)) == 1 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_listing_and_the_check(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    listings = {r["row_id"]: r for r in jobs.read_listings(spark, data_dir).collect()}
    want = {i: plain(r["title"], r["description"]) for i, r in listings.items()}
    got = {r["row_id"]: (r["mentions"], r["text_area"]) for r in jobs.text_areas(spark, data_dir).collect()}
    assert got == want
    flagged = {r["row_id"] for r in jobs.area_mentions(spark, data_dir).where("mentions_area").collect()}
    assert {i for i, (n, _) in got.items() if n} <= flagged

    homes = [(r["surface_total"], r["surface_covered"], want[i][1]) for i, r in listings.items()
             if r["operation_type"] == "Venta" and r["property_type"] in ("Casa", "Apartamento") and want[i][1] is not None]
    sized = [h for h in homes if h[:2] != (None, None)]
    matching = sum(any(x is not None and abs(x - text) < 1 for x in surfaces) for *surfaces, text in sized)
    check = jobs.text_area_check(spark, data_dir).first()
    assert tuple(check) == (len(sized), matching, pytest.approx(100 * matching / len(sized)) if sized else None, len(homes) - len(sized))
    assert check["recovered"] <= jobs.area_coverage(spark, data_dir).first()["recoverable"]


def test_enlarged_table_equals_cleaning_of_filled_in_surfaces(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    tables = shutil.copytree(data_dir, tmp_path / "tables", copy_function=shutil.copyfile)
    listings = read_table(spark, data_dir, "listings").toPandas()
    unsized = (listings.surface_total.isna() & listings.surface_covered.isna()) | (listings.surface_covered > listings.surface_total)
    texts = [plain(*x)[1] for x in zip(listings.title, listings.description)]
    listings.loc[unsized, "surface_total"] = [t for t, u in zip(texts, unsized) if u]
    listings.loc[unsized, "surface_covered"] = None
    listings.to_parquet(tables / "listings.parquet", index=False)

    got = jobs.clean_with_text_areas(spark, data_dir)
    assert not {"title", "description"} & set(got.columns)
    columns = [c for c in got.columns if c != "area_source"]
    assert_same(got.drop("area_source"), str(tables), f"SELECT {', '.join(columns)} FROM ({CLEAN_LISTINGS_SQL})", ["row_id"])
    from_text = {r["row_id"] for r in got.where("area_source = 'text'").collect()}
    assert from_text == {r["row_id"] for r in got.collect()} & set(listings.row_id[unsized]) and from_text
    _, plain_clean = duck_rows(data_dir, CLEAN_LISTINGS_SQL)
    assert got.count() > len(plain_clean)
