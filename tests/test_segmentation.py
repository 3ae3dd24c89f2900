import numpy as np
import pandas as pd
import pytest
from tasador.plans import jobs
from tasador.plans.analysis_runs import segment_run

Z = ["z_area", "z_price_per_m2", "z_bedrooms", "z_bathrooms"]


def test_standardize_matches_population_zscores(spark, sf001):
    clean = jobs.clean_listings(spark, sf001).toPandas().sort_values("row_id")
    z = jobs.standardize_features(spark, sf001).toPandas().sort_values("row_id")
    for c in ["area", "price_per_m2", "bedrooms", "bathrooms"]:
        x = clean[c]
        assert np.allclose(z[f"z_{c}"], (x - x.mean()) / x.std(ddof=0))


def test_kmeans_laws(spark, sf001):
    run = segment_run(spark, sf001)
    z = run.z.toPandas().merge(run.labels.toPandas(), on="row_id")
    assert sorted(z.cluster.unique()) == [0, 1, 2, 3]
    means = z.groupby("cluster")[Z].mean().sort_index().to_numpy()
    assert np.allclose(means, np.array(run.centres), atol=1e-9)
    points = z[Z].to_numpy()
    d = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == z.cluster.to_numpy()).all()
    inertia = d[np.arange(len(z)), z.cluster.to_numpy()].sum()
    assert run.inertia == pytest.approx(inertia, rel=1e-9)
    out = jobs.kmeans_segments(spark, sf001).toPandas()
    assert out.inertia.nunique() == 1 and len(out) == len(z)


def test_silhouette_matches_brute_force(spark, sf001):
    got = jobs.silhouette_sample(spark, sf001).toPandas().sort_values("row_id")
    z = jobs.standardize_features(spark, sf001).toPandas().set_index("row_id").loc[got.row_id]
    pts = z[Z].to_numpy()
    lab = got.cluster.to_numpy()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    expected = []
    for i in range(len(pts)):
        same = (lab == lab[i]) & (np.arange(len(pts)) != i)
        if same.sum() == 0:
            expected.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        expected.append((b - a) / max(a, b))
    assert np.allclose(got.s.to_numpy(), expected, atol=1e-9)


def test_segment_profile_and_names(spark, sf001):
    prof = jobs.segment_profile(spark, sf001).toPandas()
    assert sorted(prof.segment) == sorted(
        ["Grandes propiedades", "Compactos en zona cara", "Económicos estándar", "Amplios de precio alto"]
    )
    assert prof.listings.sum() == jobs.clean_listings(spark, sf001).count()
    assert prof.share_pct.sum() == pytest.approx(100)
    assert list(prof.sort_values("order_no").price) == sorted(prof.price)
    big = prof.loc[prof.area.idxmax()]
    assert big.segment == "Grandes propiedades"


def test_listing_segmentation_covers_every_row(spark, sf001):
    seg = jobs.listing_segmentation(spark, sf001).toPandas()
    assert seg.row_id.is_unique and len(seg) == jobs.clean_listings(spark, sf001).count()
    assert seg.segment.nunique() == 4 and seg.groupby("cluster").segment.nunique().max() == 1
