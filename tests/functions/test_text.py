"""Tests for slugs, blank strings, hash keys and URL parsing."""

from datetime import UTC, datetime
from hashlib import md5

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, TimestampType

from tallypost.functions.keys import NULL_PLACEHOLDER, row_digest, surrogate_key
from tallypost.functions.text import (
    to_canonical_string,
    is_blank,
    is_null_or_empty,
    slugify,
    slugify_name,
)
from tallypost.functions.urls import url_host, url_parameter, url_path


def test_slugify_matches_slugify_name(evaluate):
    slugs = {
        "Newborn - Care": "newborn_care",
        "2nd visit": "_2nd_visit",
        "!1": "_1",
        " Café": "_caf",
        "?": "",
    }
    assert evaluate(slugify("label"), "label string", [*slugs, None]) == [
        *slugs.values(),
        None,
    ]
    assert [slugify_name(label) for label in slugs] == list(slugs.values())


def test_is_blank_treats_only_spaces_as_whitespace(evaluate):
    texts = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}", "NA"]
    assert evaluate(is_null_or_empty("text"), "text string", texts) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(is_blank("text"), "text string", texts) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_canonical_string_is_independent_of_session_settings(evaluate):
    timestamp = datetime(2025, 7, 1, 8, 30, 0, 250_000, tzinfo=UTC)
    assert evaluate(
        to_canonical_string("at", TimestampType()), "at timestamp", [timestamp]
    ) == ["2025-07-01 08:30:00.25+00"]
    assert evaluate(
        to_canonical_string("value", DoubleType()), "value double", [10.0, 2.5, None]
    ) == ["10", "2.5", None]


def test_only_legacy_surrogate_key_treats_null_as_empty_string(evaluate):
    def hash_strings(*texts):
        return [md5(text.encode()).hexdigest() for text in texts]

    rows = [(1, "é"), (1, ""), (1, None)]
    assert evaluate(
        surrogate_key(["a", "b"]), "a long, b string", rows
    ) == hash_strings("1-é", "1-", f"1-{NULL_PLACEHOLDER}")
    assert evaluate(
        surrogate_key(["a", "b"], True), "a long, b string", rows
    ) == hash_strings("1-é", "1-", "1-")


def test_row_digest_distinguishes_nulls_field_boundaries_and_long_strings(evaluate):
    long_prefix = "x" * 100_000
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
        ("", long_prefix + "a"),
        ("", long_prefix + "b"),
    ]
    assert len(
        set(evaluate(row_digest([col("a"), col("b")]), "a string, b string", rows))
    ) == len(rows)


def test_extracts_host_and_path_from_malformed_urls(evaluate):
    cases = {
        "https://a.example:8080/p/q?x=1": ("a.example:8080", "p/q"),
        "http://a.example/p#top": ("a.example", "p#top"),
        "android-app://app.example/p": ("app.example", "/app.example/p"),
        "a.example?x=1": ("a.example", ""),
        "a.example?next=http://b.example/p": ("a.example", "p"),
        "HTTP://A.example": ("HTTP:", "/A.example"),
        "two\nlines": ("two\nlines", "two\nlines"),
        "": ("", ""),
        None: (None, None),
    }
    hosts, paths = (
        evaluate(extract("url"), "url string", cases)
        for extract in (url_host, url_path)
    )
    assert list(zip(hosts, paths)) == list(cases.values())


def test_url_parameter_uses_literal_substring_match(evaluate):
    cases = {
        "?a.b=1&c=2": "1",
        "?xa.b=2&a.b=3": "2",
        "?a.b=x%20y#top": "x%20y#top",
        "?a.b=&c": None,
        "?axb=1": None,
    }
    assert evaluate(url_parameter("url", "a.b"), "url string", cases) == list(
        cases.values()
    )
