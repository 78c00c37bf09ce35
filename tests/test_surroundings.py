"""Plazas and their surroundings, against SQL that compares all places with all."""

import itertools
import math

import numpy as np
import pytest

from tests.oracle import assert_same
from tollcast.operators.geo import near_pairs
from tollcast.plans import surroundings as S

CASES = [
    (S.nearest_station_weather, S.NEAREST_STATION_WEATHER_SQL),
    (S.rain_effect, S.RAIN_EFFECT_SQL),
    (S.upstream_plazas, S.UPSTREAM_PLAZAS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)


def test_stations_are_found_however_far_away(spark, small, monkeypatch):
    monkeypatch.setattr(S, "FIRST_KM", 0.5)
    assert_same(S.nearest_station_weather(spark, small), small, S.NEAREST_STATION_WEATHER_SQL)


@pytest.mark.parametrize("km", [50.0, 3000.0, 20016.0])
def test_near_pairs_across_poles_and_the_date_line(spark, km):
    pick = np.random.default_rng(8)
    around = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.2, -180.0), (0.1, 179.8), (89.8, 170.0), (89.9, -20.0), (12.0, 12.1)]
    places = around + list(zip(pick.uniform(-90, 90, 40).tolist(), pick.uniform(-180, 180, 40).tolist()))
    rows = [(i, *place) for i, place in enumerate(places)]
    frame = spark.createDataFrame([*rows, (99, None, 0.0), (98, 91.0, 0.0)], "id long, latitude double, longitude double")
    found = {(r.id, r.other_id) for r in near_pairs(frame, frame, km).collect()}

    def apart(a, b):
        point = lambda p: [f(math.radians(p[0])) * g for f, g in ((math.cos, math.cos(math.radians(p[1]))), (math.cos, math.sin(math.radians(p[1]))), (math.sin, 1))]
        return 2 * 6371 * math.asin(min(1, math.dist(point(a), point(b)) / 2))

    assert found == {(i, j) for (i, a), (j, b) in itertools.product(enumerate(places), repeat=2) if apart(a, b) <= km}


def test_silent_stations_make_way_for_the_next_ones(spark, medium, monkeypatch):
    monkeypatch.setattr(S, "FIRST_STATIONS", 1)
    assert_same(S.nearest_station_weather(spark, medium), medium, S.NEAREST_STATION_WEATHER_SQL)


def test_leaders_are_found_across_blocks(spark, medium, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_PLAZAS", 1)
    assert_same(S.upstream_plazas(spark, medium), medium, S.UPSTREAM_PLAZAS_SQL)
