"""Least squares against numpy, and the k-means fixed point."""

from __future__ import annotations

import numpy as np
import pytest

from emberline.operators import models
from emberline.operators.marts import mart_from_raw, matched_countries
from emberline.sources.catalog import RawTables


@pytest.fixture(scope="module")
def mart(spark, sf001):
    m = mart_from_raw(RawTables(spark, sf001)).cache()
    m.count()
    return m


def test_regression_matches_closed_form(mart):
    got = {r["term"]: r for r in models.emissions_regression(mart).collect()}
    rows = matched_countries(mart).select("total_emissions_mtco2", *models.PREDICTORS).dropna().toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy() for c in models.PREDICTORS])
    y = rows["total_emissions_mtco2"].to_numpy()
    scale = np.abs(x).max(axis=0)
    beta, *_ = np.linalg.lstsq(x / scale, y, rcond=None)
    beta = beta / scale
    assert got["intercept"]["n"] == len(rows)
    for term, b in zip(["intercept"] + models.PREDICTORS, beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-12)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got["population"]["r2"] == pytest.approx(r2, rel=1e-6)


def test_kmeans_fixed_point(mart):
    out = models.climate_profiles(mart).toPandas()
    feats = models.profile_features(mart).toPandas().set_index("country_name")
    x = feats[models.FEATURES].to_numpy(dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = out.set_index("country_name").loc[feats.index, "cluster"].to_numpy()
    assert len(set(labels)) == 4
    means = np.array([z[labels == k].mean(axis=0) for k in range(4)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_weather_adjusted_emissions(spark):
    """Fits per country against numpy; countries with too few years or one temperature are left out."""
    rng = np.random.default_rng(3)
    data = {"Ayland": rng.normal(280, 3, 9), "Beeland": rng.normal(290, 2, 3), "Two years": [280.0, 281.0],
            "Constant": [285.0] * 5, "World": rng.normal(287, 1, 6)}
    rows = [(name, name[:3], 2000 + k, "Aggregates" if name == "World" else "North", float(t), float(2 * t + rng.normal()))
            for name, temperatures in data.items() for k, t in enumerate(temperatures)]
    frame = spark.createDataFrame(rows, "country_name string, iso3 string, emission_year int, region_name string, "
                                        "temperature_k double, total_emissions_mtco2 double")
    found = models.weather_adjusted_emissions(frame.drop("temperature_k"), frame.select("iso3", "emission_year", "temperature_k"))
    found = {(row.country_name, row.emission_year): row for row in found.collect()}
    assert {name for name, _ in found} == {"Ayland", "Beeland"}
    for name in ("Ayland", "Beeland"):
        own = [row for row in rows if row[0] == name]
        slope, intercept = np.polyfit([row[4] for row in own], [row[5] for row in own], 1)
        for row in own:
            fit = found[name, row[2]]
            assert fit.slope == pytest.approx(slope) and fit.fitted == pytest.approx(intercept + slope * row[4])
            assert fit.residual == pytest.approx(row[5] - fit.fitted)
