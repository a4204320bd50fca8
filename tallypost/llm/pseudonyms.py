"""Format-preserving pseudonymisation of PII: identification numbers, addresses and dates.

A value that passes its format's validation is parsed into a mixed-radix digit array. A keyed
Feistel network encrypts the array, and the result is rendered in the value's original layout with
recomputed check digits. The mapping is deterministic across documents and one-to-one, so it needs
no lookup table. The implementation uses only built-in column functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

FEISTEL_STEPS = 10

# The 73,049 days from 1900 through 2099 factor exactly into 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_LAST_DAY = "2099-12-31"
_DAY_RADICES = (17, 4297)
_MONTHS = "January February March April May June July August September October November December".split()


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``read`` parses a string matching ``pattern`` into digits and radices, or returns null if it is
    invalid. ``write`` renders replacement digits in the original string's layout.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymise(documents: DataFrame, key: str, *, restore: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, and the ``kinds`` of the replaced values in order.

    ``card``   13 to 19 digits that start with 2 to 6 and pass the Luhn check; preserves the first digit
    ``iban``   passes the mod-97 check; preserves the country code and other letters
    ``ssn``    a US social security number within the valid ranges
    ``phone``  North American, or international with ``+``; preserves the country code's leading digits
    ``ip``     an IPv4 address; preserves the number of digits in each octet
    ``date``   a valid date from 1900 to 2099; ambiguous slash-separated dates are parsed month-first
    ``email``  replaces letters and digits before the ``@``; preserves the domain

    A value maps to the same pseudonym regardless of spacing or layout. Values that fail validation
    and all other text are left unchanged. Null text stays null. Rows are processed independently,
    without a shuffle, regardless of their ids.

    With ``restore``, the same ``key`` recovers the original values. The round trip is exact except
    for two date cases: unpadded dates may gain leading zeros, and the pseudonym of a slash-separated
    day-first date may be parsed month-first. Anyone with access to the query plan can also recover
    the values, so protect event logs as carefully as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = col("text").cast("string")
    # A match cannot start or end inside a word or a dotted number. A date may be followed by a time.
    pii_pattern = rf"(?<!\w)(?<!\d\.)(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?=T\d)|(?!\w|\.\d))"
    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pii_pattern), 0)
    ).otherwise(array())

    def parse_match(value: Column) -> Column:
        def try_format(number: int, fmt: PiiFormat) -> Column:
            fields = {
                "text": value,
                "format": lit(number),
                "kind": lit(fmt.kind),
                "places": fmt.read(value),
            }
            return when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(*(v.alias(n) for n, v in fields.items())),
            )

        return coalesce(
            *(try_format(number, fmt) for number, fmt in enumerate(PII_FORMATS))
        )

    def build_replacement(value: Column) -> Column:
        def format_digits(digits: Column) -> Column:
            branches = (
                when(value["format"] == n, fmt.write(value["text"], digits))
                for n, fmt in enumerate(PII_FORMATS)
            )
            return coalesce(*branches)

        digits = feistel(
            value["places"], concat(lit(secret), value["kind"]), inverse=restore
        )
        return when(value["places"].isNotNull(), _let(digits, format_digits)).otherwise(
            value["text"]
        )

    matches_df = documents.select(
        "doc_id", text.alias("text"), transform(candidates, parse_match).alias("found")
    )
    replaced_text = _replace_matches(
        col("text"), pii_pattern, transform("found", build_replacement)
    )
    return matches_df.select(
        "doc_id",
        when(size("found") > 0, replaced_text).otherwise(col("text")).alias("text"),
        F.filter("found", lambda value: value["places"].isNotNull())["kind"].alias(
            "kinds"
        ),
    )


def feistel(radix_digits: Column, key: Column, *, inverse: bool = False) -> Column:
    """Apply a keyed Feistel permutation to an array of (``digit``, ``radix``) and return the new digits.

    The even and odd positions form the two halves. Each round hashes the key and one half, then
    adds the result element-wise to the other half. Subtracting the same values inverts the round.
    """

    def apply_round(digits: Column, round_index: Column) -> Column:
        other_half = F.filter(digits, lambda _, index: (index + round_index) % 2 == 1)
        seed = sha2(
            concat_ws(
                "|",
                key,
                round_index,
                radix_digits["radix"].cast("string"),
                other_half.cast("string"),
            ),
            256,
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = pmod(xxhash64(seed, index), radix_digits[index]["radix"]).cast(
                "int"
            )
            shifted = pmod(
                digit - shift if inverse else digit + shift,
                radix_digits[index]["radix"],
            )
            return when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        return _let(
            seed,
            lambda seed: transform(
                digits, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    rounds = sorted(range(FEISTEL_STEPS), reverse=inverse)
    return aggregate(lit(rounds), radix_digits["digit"].cast("array<int>"), apply_round)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _place(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _with_decimal_radix(digits: Column) -> Column:
    return transform(digits, lambda digit: _place(digit, 10))


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace the matches of ``pattern`` with ``values``, in order."""
    segments = split(text, pattern)
    replacements = values.cast("array<string>")
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _make_digit_format(kind: str, pattern: str, changing: str) -> PiiFormat:
    """Build a format without check digits that encrypts the digits matching the ``changing`` regex."""
    return PiiFormat(
        kind,
        pattern,
        lambda value: _with_decimal_radix(_extract_integers(value, changing)),
        lambda value, digits: _replace_matches(value, changing, digits),
    )


_CARD_BODY = r"(?<!^)\d(?!$)"


def _with_luhn_digit(number: Column) -> Column:
    weighted = transform(
        reverse(_extract_integers(number, r"\d(?!$)")),
        lambda digit, index: when(index % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    check_digit = pmod(
        -aggregate(weighted, lit(0), lambda acc, digit: acc + digit), lit(10)
    )
    return _replace_matches(number, r"\d$", array(check_digit))


def _read_card(value: Column) -> Column:
    return when(
        value == _with_luhn_digit(value),
        _with_decimal_radix(_extract_integers(value, _CARD_BODY)),
    )


def _write_card(value: Column, digits: Column) -> Column:
    return _let(_replace_matches(value, _CARD_BODY, digits), _with_luhn_digit)


_IBAN_BODY = r"(?<=.{4})\d"


def _with_iban_check(iban: Column) -> Column:
    country = substring(iban, 1, 2)
    account = substr(iban, lit(5))
    chars = _extract_all(concat(account, country, lit("00")), r"\w")
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _read_iban(value: Column) -> Column:
    return when(
        value == _with_iban_check(value),
        _with_decimal_radix(_extract_integers(value, _IBAN_BODY)),
    )


def _write_iban(value: Column, digits: Column) -> Column:
    return _let(_replace_matches(value, _IBAN_BODY, digits), _with_iban_check)


def _read_ssn(value: Column) -> Column:
    area, group, serial = (
        _extract_integers(value, r"\d+")[index] for index in range(3)
    )
    radix_digits = array(
        _place(area - 1 - (area > 666).cast("int"), 898),
        _place(group - 1, 99),
        _place(serial - 1, 9999),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), radix_digits
    )


def _write_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _choose_by_octet_width(octet: Column, *choices: int) -> Column:
    return (
        when(octet < 10, choices[0]).when(octet < 100, choices[1]).otherwise(choices[2])
    )


def _read_ip(value: Column) -> Column:
    octets = _extract_integers(value, r"\d+")
    radix_digits = transform(
        octets,
        lambda n: _place(
            n - _choose_by_octet_width(n, 0, 10, 100),
            _choose_by_octet_width(n, 10, 90, 156),
        ),
    )
    return when(array_max(octets) <= 255, radix_digits)


def _write_ip(value: Column, digits: Column) -> Column:
    octets = zip_with(
        _extract_integers(value, r"\d+"),
        digits,
        lambda octet, digit: digit + _choose_by_octet_width(octet, 0, 10, 100),
    )
    return _replace_matches(value, r"\d+", octets)


_LOCAL_PART_CHAR = r"[A-Za-z0-9](?=.*@)"


def _char_class_base(char: Column) -> Column:
    return when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


def _read_email(value: Column) -> Column:
    def encode_char(char: Column) -> Column:
        return _place(
            F.ascii(char) - _char_class_base(char), when(char <= "9", 10).otherwise(26)
        )

    return transform(_extract_all(value, _LOCAL_PART_CHAR), encode_char)


def _write_email(value: Column, digits: Column) -> Column:
    chars = zip_with(
        _extract_all(value, _LOCAL_PART_CHAR),
        digits,
        lambda char, digit: F.char(_char_class_base(char) + digit),
    )
    return _replace_matches(value, _LOCAL_PART_CHAR, chars)


def _make_date_format(pattern: str, order: str) -> PiiFormat:
    """Build a date format with the given field ``order``: y for year, m for month, n for month name, d for day."""

    def read(value: Column) -> Column:
        fields = {
            field: _extract_all(value, r"\w+")[position]
            for position, field in enumerate(order)
        }
        month = (
            array_position(lit(_MONTHS), fields["n"]) if "n" in fields else fields["m"]
        )

        def encode_date(date: Column) -> Column:
            day_offset, (high_radix, low_radix) = (
                datediff(date, lit(_FIRST_DAY)),
                _DAY_RADICES,
            )
            digits = array(
                _place(day_offset / low_radix, high_radix),
                _place(day_offset % low_radix, low_radix),
            )
            return when(date.between(_FIRST_DAY, _LAST_DAY), digits)

        return _let(
            concat_ws("-", fields["y"], month, fields["d"]).try_cast("date"),
            encode_date,
        )

    def write(value: Column, digits: Column) -> Column:
        def match_padding(number: Column) -> Column:
            is_unpadded = (
                value.rlike(r"\b\d\b") if "m" in order else ~value.rlike(r"\b0")
            )
            return when(is_unpadded, number.cast("string")).otherwise(
                format_string("%02d", number)
            )

        def format_date(date: Column) -> Column:
            month_name = lit(_MONTHS)[F.month(date) - 1]
            fields = {
                "y": year(date).cast("string"),
                "m": match_padding(F.month(date)),
                "n": month_name,
                "d": match_padding(day(date)),
            }
            return _replace_matches(
                value, r"\w+", array(*(fields[field] for field in order))
            )

        return _let(
            date_add(lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1]),
            format_date,
        )

    return PiiFormat("date", pattern, read, write)


_OCTET = r"(?:0|[1-9]\d{0,2})"
_MONTH_NAME = f"(?:{'|'.join(_MONTHS)})"

# If several patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
        _read_email,
        _write_email,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _read_iban,
        _write_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _read_ip, _write_ip),
    _make_digit_format(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        changing=r"\d(?=(?:\D*\d){0,9}$)",
    ),
    _make_digit_format(
        "phone", r"\+[2-9](?:[ ()-]{0,2}\d){7,14}", changing=r"(?<=.{3})\d"
    ),
    _make_date_format(r"\d{4}[-/]\d\d?[-/]\d\d?", "ymd"),
    _make_date_format(r"\d\d?\.\d\d?\.\d{4}|(?:1[3-9]|[23]\d)/\d\d?/\d{4}", "dmy"),
    _make_date_format(r"\d\d?/\d\d?/\d{4}", "mdy"),
    _make_date_format(rf"\d\d? {_MONTH_NAME} \d{{4}}", "dny"),
    _make_date_format(rf"{_MONTH_NAME} \d\d?, \d{{4}}", "ndy"),
)
