"""Test doubles for geocoding and for simulating job failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from geoenrich.geocoding.addresses import Geocoder
from tests.building import make_df


class FakeStreetGeocoder(Geocoder):
    """Geocoder backed by a street-to-coordinates mapping. Records requested streets in `asked`."""

    def __init__(self, points: dict[str, tuple]) -> None:
        self.points = points
        self.asked: list[str] = []

    def locate(self, requests: DataFrame) -> DataFrame:
        streets = [(text, text.partition(",")[0]) for (text,) in requests.collect()]
        self.asked += sorted(street for _, street in streets)
        matches = [
            (text, *self.points[street])
            for text, street in streets
            if street in self.points
        ]
        return make_df(
            requests.sparkSession,
            "request_text string, lat double, lng double",
            matches,
        )


@contextmanager
def stopped_in(
    owner: object, name: str, damage: Callable[[], None] = tuple
) -> Iterator[None]:
    """Patch a method to call `damage` and then raise, and assert that the block fails with that error."""

    def inject_failure(*args: object, **kwargs: object) -> None:
        damage()
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
