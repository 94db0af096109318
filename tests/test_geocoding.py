"""Tests for address geocoding. The service, API key and responses are fake; no requests are sent."""

import pickletools
import time
from types import SimpleNamespace
from unittest import mock
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle

from geoenrich import schemas
from geoenrich.geocoding.addresses import build_address_lookup, get_distinct_requests
from geoenrich.geocoding.cache import CachedGeocoder
from geoenrich.geocoding.recorded import RecordedGeocoder
from geoenrich.geocoding.retries import ReplayProvider, RetryingGeocoder
from geoenrich.geocoding.web import WebProvider, http_connection, http_get
from geoenrich.operators.hotels import fill_coordinates
from geoenrich.plans import geocoding
from geoenrich.reports.geocoder import classify_responses
from geoenrich.sources.storage import own_scratch
from geoenrich.sources.tables import load_tables
from tests.building import (
    RIVERSIDE,
    SEASIDE,
    answer,
    make_df,
    hotel,
    response,
    write_table,
)
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.doubles import FakeStreetGeocoder

URL = "https://geocoder.invalid/json?language=en"
KEY = "made-up-key"


def make_fake_connection_factory(handler, log_path=None):
    """Return a factory for fake HTTP connections that respond with `handler(target)`.

    A None response simulates a connection failure.
    """

    class FakeConnection:
        def __init__(self, url, timeout):
            self.opened = time.time_ns()

        def request(self, method, target):
            self.reply = handler(target)
            if log_path:
                with log_path.open("a") as log_file:
                    log_file.write(f"{time.time()} {self.opened} {target}\n")

        def getresponse(self):
            if self.reply is None:
                raise ConnectionError
            return SimpleNamespace(status=self.reply[0], read=self.reply[1].encode)

        def close(self):
            self.reply = None

    return FakeConnection


@pytest.fixture
def requests(spark):
    return lambda *streets: make_df(
        spark,
        "request_text string",
        [(f"{street}, Oldport, Norland",) for street in streets],
    )


def test_each_geocoder_is_queried_once_per_unresolved_address(spark):
    primary = FakeStreetGeocoder({"A": SEASIDE})
    fallback = FakeStreetGeocoder({"A": (0, 0), "B": RIVERSIDE})
    rows = [
        hotel(1, (1, 2), "Own"),
        *[hotel(1, (95, "NA"), "A")] * 2,
        hotel(2, ("", ""), "B"),
    ]
    hotels_df = make_df(spark, schemas.HOTEL, [*rows, hotel(3, (None, 4), "C")])
    geocoded_df = fill_coordinates(
        hotels_df, build_address_lookup(primary), build_address_lookup(fallback)
    )
    assert_rows_equal(
        geocoded_df.select("id", "latitude", "longitude", "source"),
        [
            (1, 1.0, 2.0, "own"),
            *[(1, 95.0, SEASIDE[1], "geocoder")] * 2,
            (2, *RIVERSIDE, "geocoder"),
            (3, None, 4.0, "none"),
        ],
    )
    assert (primary.asked, fallback.asked) == (["A", "B", "C"], ["B", "C"])


def test_retries_only_connection_failures_with_exponential_backoff(spark, requests):
    responses = [
        response(1, "Flaky", None, None),
        response(2, "Flaky", answer(SEASIDE)),
        response(3, "Refused", "{}", 429),
        response(4, "Refused", answer(SEASIDE)),
        response(5, "Unknown", answer()),
        *(response(i, "Down", None, None) for i in range(6, 10)),
        response(10, "Down", answer(SEASIDE)),
    ]
    delays = []
    provider = ReplayProvider(make_df(spark, schemas.RESPONSE, responses))
    requests_df = requests("Flaky", "Refused", "Unknown", "Down")
    outcomes_df = RetryingGeocoder(provider, sleep=delays.append).outcomes(requests_df)
    assert {
        address.partition(",")[0]: tuple(rest)
        for address, *rest in collect_rows(outcomes_df)
    } == {
        "Flaky": (2, "ok", *SEASIDE),
        "Refused": (1, "error", None, None),
        "Unknown": (1, "not_found", None, None),
        "Down": (4, "unreachable", None, None),
    }
    assert delays == [0.5, 1.0, 2.0]


def test_cache_persists_across_instances_and_never_overwrites_entries(
    spark, requests, tmp_path
):
    old_geocoder = FakeStreetGeocoder({"A": SEASIDE})
    new_geocoder = FakeStreetGeocoder({"A": (0, 0), "B": RIVERSIDE})
    CachedGeocoder(spark, str(tmp_path), old_geocoder).refresh(requests("A", "B"))
    cache = CachedGeocoder(spark, str(tmp_path), new_geocoder)
    cache.refresh(requests("A", "B"))
    assert_rows_equal(cache.locate(requests("A")).select("lat", "lng"), [SEASIDE])
    assert new_geocoder.asked == ["B"] and cache.read().count() == 2


def test_web_provider_sends_each_address_once_and_respects_rate_limit(
    requests, tmp_path
):
    log_path = tmp_path / "calls"
    streets = ["Down", "Å & B #1", *(f"Quay {number}" for number in range(10))]
    connect = make_fake_connection_factory(
        lambda target: None if "Down" in target else (200, "{}"), log_path
    )
    provider = WebProvider(
        URL, KEY, 10, connections=2, requests_per_task=3, connect=connect
    )
    outcomes_df = (
        RetryingGeocoder(provider, retries=0)
        .outcomes(requests(*streets))
        .select("status")
    )
    for _ in range(2):
        assert_rows_equal(outcomes_df, [("unreachable",), *[("error",)] * 11])

    timestamps, connection_ids, targets = zip(
        *sorted(map(str.split, log_path.read_text().splitlines()))
    )
    queries = [parse_qs(urlsplit(target).query) for target in targets]
    assert sorted(query.pop("q")[0].partition(",")[0] for query in queries) == sorted(
        streets
    )
    assert all(query == {"language": ["en"], "key": [KEY]} for query in queries)
    assert len(set(connection_ids)) == 2 * 2
    # Of any three requests, two share a connection, which is throttled to one request per 0.2 s.
    assert all(
        float(last) - float(first) > 0.15
        for first, last in zip(timestamps, timestamps[2:])
    )


def test_returns_one_row_per_request_despite_http_and_connection_errors(requests):
    responses = [(402, "{}"), None, None, (200, answer(SEASIDE))]
    connect = make_fake_connection_factory(
        lambda target: responses[int(target.partition("q=")[2][:2]) % 4]
    )
    geocoder = RetryingGeocoder(
        WebProvider(URL, KEY, 999, 1, 10, connect=connect), 1, 0.0
    )
    outcomes_df = geocoder.outcomes(requests(*range(20, 60))).select(
        "status", "attempts"
    )
    assert_rows_equal(
        outcomes_df,
        [("error", 1), ("unreachable", 2), ("unreachable", 2), ("ok", 1)] * 10,
    )


def test_interrupted_refresh_resumes_without_resending_completed_batch(
    spark, requests, tmp_path
):
    log_path = tmp_path / "calls"
    body = answer(SEASIDE)
    provider = WebProvider(
        URL,
        KEY,
        999,
        1,
        10,
        connect=make_fake_connection_factory(lambda target: (200, body), log_path),
    )
    cache = CachedGeocoder(spark, str(tmp_path / "cache"), RetryingGeocoder(provider))
    tasks = [provider.task(), RuntimeError("stopped on purpose")]
    with mock.patch.object(WebProvider, "task", side_effect=tasks), pytest.raises(
        RuntimeError
    ):
        with own_scratch(spark):
            cache.refresh(requests(*range(20)))
    assert 0 < cache.read().count() < 20
    cache.refresh(requests(*range(20)))
    assert cache.read().count() == len(log_path.read_text().splitlines()) == 20


def test_fill_coordinates_and_replay_do_not_rescan_inputs(
    spark, as_if_large, small_dir
):
    hotels_df, responses_df = load_tables(
        spark, small_dir, "hotels", "geocoder_responses"
    )
    plan = get_physical_plan(
        fill_coordinates(
            hotels_df, build_address_lookup(RecordedGeocoder(responses_df))
        )
    )
    assert plan.count("hotels.parquet") == 1 and "geocoder_responses" not in plan
    provider = ReplayProvider(responses_df).prepared_for(
        get_distinct_requests(hotels_df), attempts=4
    )
    plan = get_physical_plan(
        next(provider.ask(get_distinct_requests(hotels_df), attempt=3))
    )
    assert "geocoder_responses" not in plan and "Window" not in plan


def test_duplicate_json_keys_are_accepted_in_default_session(spark):
    body = '{"note":1,"note":2,"results":[{"geometry":{"lat":1.5,"lng":2.5}}]}'
    responses_df = make_df(
        spark.newSession(), schemas.RESPONSE, [response(1, "A", body)]
    )
    assert_rows_equal(
        classify_responses(responses_df).select("outcome", "lat", "lng"),
        [("ok", 1.5, 2.5)],
    )


def test_pickled_web_task_does_not_depend_on_geoenrich():
    pickled = cloudpickle.dumps(WebProvider(URL, KEY).task())
    pickled_strings = {
        arg for _, arg, _ in pickletools.genops(pickled) if isinstance(arg, str)
    }
    assert not pickled_strings & {
        "geoenrich.schemas",
        "geoenrich.sources.storage",
        "WebProvider",
    }


def test_http_get_returns_http_errors_and_closes_connection_on_timeout():
    error_response = SimpleNamespace(status=429, read=lambda: b"slow \xff")
    connection = mock.Mock(
        **{"getresponse.side_effect": [error_response, TimeoutError()]}
    )
    assert (
        http_get(connection, "/") == (429, "slow \ufffd")
        and not connection.close.called
    )
    assert http_get(connection, "/") == (None, None) and connection.close.called


def test_http_connection_respects_proxy_env_vars(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.invalid:3128")
    monkeypatch.setenv("no_proxy", "near.invalid")
    assert http_connection(URL, 1).host == "proxy.invalid"
    assert http_connection("https://near.invalid/", 1).host == "near.invalid"


def test_web_provider_hides_api_key_and_rejects_invalid_arguments():
    assert KEY not in repr(WebProvider(URL, KEY))
    for args in (("file:///notes", KEY), (URL, KEY, 0)):
        with pytest.raises(ValueError):
            WebProvider(*args)


def test_live_geocoding_runs_only_when_provider_is_configured(spark, tmp_path):
    hotels = [hotel(1, RIVERSIDE), hotel(2, (1.5, "NA"))]
    body = answer(SEASIDE)
    write_table(tmp_path / "hotels.parquet", schemas.HOTEL, hotels)
    live_provider = WebProvider(
        URL, KEY, 100, connect=make_fake_connection_factory(lambda target: (200, body))
    )
    expected_by_provider = {
        None: (0, "not_asked", 1.5, None),
        live_provider: (1, "ok", 1.5, SEASIDE[1]),
    }
    for provider, expected in expected_by_provider.items():
        with mock.patch.object(geocoding, "web_provider", return_value=provider):
            result_df = geocoding.geocode_live_service(spark, str(tmp_path))
        assert_rows_equal(result_df, [(2, "Quay 1, Oldport, Norland", *expected)])
