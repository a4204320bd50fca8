"""Tests that pseudonymisation is format-preserving, consistent and reversible. All PII is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest

from tallypost.llm.pseudonyms import pseudonymise
from tests.comparing import get_physical_plan, collect_sorted_rows

KEY = "a key made up for the test"


@pytest.fixture
def replaced(corpus):
    def pseudonymise_texts(originals, key=KEY, **options):
        return [
            text
            for _, text, _ in collect_sorted_rows(
                pseudonymise(corpus(originals), key, **options)
            )
        ]

    return pseudonymise_texts


def to_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(card)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def passes_mod_97(iban):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def could_be_issued(ssn):
    return re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)


def test_replaces_each_pii_type_with_valid_value_in_same_format(corpus, replaced):
    rng = random.Random(0)
    cards = [
        "4111 1111 1111 1111",
        "3782-822463-10005",
        *filter(passes_luhn, (f"5{n:015}" for n in range(500))),
    ]
    cases = [("card", card, passes_luhn) for card in cards]
    cases += [
        ("iban", iban, passes_mod_97)
        for iban in ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    ]
    cases += [
        ("ssn", f"{area:03}-01-9999", could_be_issued)
        for area in range(1, 900)
        if area != 666
    ]
    cases += [
        ("ip", str(ipaddress.ip_address(rng.getrandbits(32))), ipaddress.ip_address)
        for _ in range(200)
    ]
    cases += [
        ("date", str(date(1900, 1, 1) + timedelta(days)), date.fromisoformat)
        for days in range(0, 73049, 397)
    ]
    cases += [
        ("phone", phone, bool)
        for phone in ["+1 (212) 555-0142", "212.555.0142", "+49 30 901820"]
    ]
    cases += [
        (
            "email",
            "Ann.Lee_07@mail.example.com",
            lambda email: email.endswith("@mail.example.com"),
        )
    ]

    originals = [f"(é {value}, é)" for _, value, _ in cases]
    rows = collect_sorted_rows(pseudonymise(corpus(originals), KEY))
    for (pii_type, _, is_valid), original, (_, text, detected_types) in zip(
        cases, originals, rows, strict=True
    ):
        assert (
            detected_types == (pii_type,)
            and text != original
            and to_format_mask(text) == to_format_mask(original)
            and is_valid(text[3:-4])
        )
    assert replaced([text for _, text, _ in rows], restore=True) == originals


def test_pseudonyms_are_a_permutation_of_all_values_in_a_format(replaced):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    pseudonyms = " ".join(
        replaced(
            [
                " ".join(addresses[start : start + 500])
                for start in range(0, 10_000, 500)
            ]
        )
    ).split()
    assert sorted(pseudonyms) == addresses
    assert (
        sum(original == pseudonym for original, pseudonym in zip(addresses, pseudonyms))
        < 10
    )


def test_pseudonyms_are_consistent_across_formats(replaced):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%Y-%m-%dT10:00",
    ]
    dates = replaced([date(1984, 2, 29).strftime(fmt) for fmt in date_formats])
    assert (
        len(
            {
                datetime.strptime(date_str, fmt)
                for date_str, fmt in zip(dates, date_formats)
            }
            - {datetime(1984, 2, 29)}
        )
        == 1
    )
    numbers = replaced(
        [
            "4111111111111111",
            "4111-1111-1111-1111",
            "+1 (212) 555-0142",
            "212-555-0142",
            "+12125550142",
        ]
    )
    assert extract_digits(numbers[0]) == extract_digits(numbers[1])
    assert (
        extract_digits(numbers[2])
        == "1" + extract_digits(numbers[3])
        == extract_digits(numbers[4])
    )
    assert replaced(["4111111111111111"], key="another made-up key") != numbers[:1]


def test_values_that_fail_validation_are_unchanged(corpus):
    texts = [
        "4111111111111112",
        "id4111111111111111",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
    ]
    texts += [
        "GB83 WEST 1234 5698 7654 32",
        "version 4.0. costs 1,250",
        "@handle",
        "13/13/2020",
        "9" * 100_000,
    ]
    texts += ["1850-01-01", "", None]
    assert collect_sorted_rows(pseudonymise(corpus(texts), KEY)) == [
        (doc_id, text, ()) for doc_id, text in enumerate(texts)
    ]


def test_adjacent_values_are_pseudonymised_independently(replaced):
    values = [
        "+1 (212) 555-0142",
        "192.0.2.17",
        "4111111111111111",
        "4111111111111112",
        "a@b.example",
        "2020-01-31",
    ]
    *individual_results, combined_result = replaced([*values, " ".join(values)])
    assert combined_result == " ".join(individual_results)


def test_physical_plan_has_no_python_udf_or_shuffle(frame):
    plan = get_physical_plan(
        pseudonymise(frame("doc_id long, text string", [(1, "")]).coalesce(1), KEY)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan) and KEY not in plan
