"""Nearest businesses and fair stars, against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reviewlens.operators import fairness, nearby
from reviewlens.operators.training import is_usable


def nearest(places: dict, count: int = 10) -> set:
    """Lists by the haversine formula over all pairs."""
    keys = sorted(places)
    lat, lon = np.radians(np.array([places[k] for k in keys], float).reshape(-1, 2)).T
    out = set()
    for i, key in enumerate(keys):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(int)
        best = sorted((metres[j], k) for j, k in enumerate(keys) if k != key)[:count]
        out |= {(key, rank, k, int(m)) for rank, (m, k) in enumerate(best, 1)}
    return out


def known(rows) -> dict:
    return {
        r.business_id: (r.latitude, r.longitude) for r in rows
        if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
        and (r.latitude, r.longitude) != (0, 0)
    }


def test_nearby_at_edges_of_the_map(spark):
    """Made-up places: a dense town, many businesses in one house, the date line, poles and lone farms."""
    rng = np.random.default_rng(1)
    spots = [(48 + a, 11 + b) for a, b in rng.normal(0, 0.01, (150, 2))] + [(48.05, 11.0)] * 40
    spots += [(a, b) for a, b in zip(rng.uniform(-20, 20, 30), [180.0, -179.99, 179.9] * 10)]
    spots += [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.9, 180.0), (-0.0, 0.0), (0.0, 5.0), (91.0, 0.0), (None, 3.0), (float("nan"), 1.0)]
    spots += [tuple(p) for p in rng.uniform(-80, 80, (40, 2))]
    rows = [(f"b{i * 7919 % 1000:03}", *(None if v is None else float(v) for v in p)) for i, p in enumerate(spots)]
    table = spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    got = [tuple(r) for r in nearby.nearby_businesses(table).collect()]
    assert len(got) == len(set(got)) and set(got) == nearest(known(table.collect()))
    assert nearby.nearby_businesses(table.limit(0)).count() == 0
    few = table.where("business_id < 'b009'")
    assert {tuple(r) for r in nearby.nearby_businesses(few).collect()} == nearest(known(few.collect()))


def solved(rows) -> dict:
    """Fair stars from the whole system of equations."""
    users, businesses = sorted({r.user_id for r in rows}), sorted({r.business_id for r in rows})
    place = {("u", k): i for i, k in enumerate(users)} | {("b", k): len(users) + i for i, k in enumerate(businesses)}
    mean = np.mean([r.stars for r in rows])
    left, right = 5.0 * np.eye(len(place)), np.zeros(len(place))
    for r in rows:
        at = [place["u", r.user_id], place["b", r.business_id]]
        left[np.ix_(at, at)] += 1
        right[at] += r.stars - mean
    x = np.linalg.solve(left, right)
    return {k: mean + x[place["b", k]] for k in businesses}


def test_fair_stars_of_equal_and_missing_ratings(spark):
    rows = [("a", "x", 4.0), ("a", "y", 4.0), ("b", "x", 4.0), (None, "x", 1.0), ("a", None, 1.0), ("a", "x", 10.0), ("a", "z", None)]
    table = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    assert sorted(tuple(r) for r in fairness.fair_business_stars(table).collect()) == [("x", 2, 4.0, 4.0), ("y", 1, 4.0, 4.0)]
    assert fairness.fair_business_stars(table.limit(0)).count() == 0
