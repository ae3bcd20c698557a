"""Pseudonymize PII such as account numbers, dates and addresses with format-preserving encryption.

A value that passes validation for its format is permuted under a secret key into another valid
value with the same length and punctuation. The mapping is deterministic across documents and runs,
is collision-free, and needs no stored lookup table.
"""

import re
from collections.abc import Callable
from datetime import date
from functools import partial
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopmart.llm.corpus import select_texts
from shopmart.llm.feistel import FeistelCipher
from shopmart.llm.tasks import Columns, map_blocks

MIN_KEY_BYTES = 16
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    "January February March April May June July August September October November December"
).split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SOCIAL_SECURITY_FIELDS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and replaced spans (`kind`, `start`, `end`).

    Supports payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 addresses, dates from 1900 to 2099 (numeric or with an English month name), and the local
    part of email addresses. Invalid values and null texts are left unchanged. Pass `restore` with
    the same key to recover the original values. Rows are processed independently, so duplicates and
    rows with a null `doc_id` need no special handling.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    block_fn = partial(_pseudonymize_block, cipher=FeistelCipher(key, backward=restore))
    return map_blocks(
        select_texts(docs), block_fn, f"doc_id long, text string, replaced {spans_type}"
    )


def rewrite(text: str, cipher: FeistelCipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Pseudonymize the valid PII values in `text` and return the new text and replaced spans."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pseudonym = FORMATS[match.lastgroup][1](match[0], cipher)
        if pseudonym:
            spans.append((match.lastgroup, *match.span()))
        return pseudonym or match[0]

    return PII_PATTERN.sub(replace_match, text), spans


def _pseudonymize_block(block: pa.RecordBatch, cipher: FeistelCipher) -> Columns:
    texts = block["text"].to_pylist()
    spans: list[list] = [[] for _ in texts]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(block["text"], "[0-9@]")
    ).to_pylist():
        texts[row], spans[row] = rewrite(texts[row], cipher)
    return {"doc_id": block["doc_id"], "text": texts, "replaced": spans}


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the prefix used to detect it.

    The prefix is the first digit, or the first two if the number starts with 2.
    """
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    prefix = re.match(_CARD_PREFIX_PATTERN, number)[0]
    payload = prefix + _permute_digits(
        number[len(prefix) : -1], cipher, f"card {prefix}"
    )
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and all letters."""
    country, account = value[:2], value[4:]
    if _iban_check_digits(country, account) != value[2:4]:
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if any(
        field not in domain for field, domain in zip(fields, SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving up to two digits of the country code.

    A US number gets the same pseudonym with or without its leading 1.
    """
    number = _extract_digits(value)
    if value.startswith("+"):
        code_len = 1 if number[0] in "17" else 2
    else:
        code_len = len(number) - 10
    return _replace_digits(
        value, number[:code_len] + _permute_digits(number[code_len:], cipher, "phone")
    )


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [OCTETS_BY_DIGITS[len(octet)] for octet in value.split(".")]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ip")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Infer a date's field order and pseudonymize it. Ambiguous slash dates are month-first."""
    first, second, _ = re.findall(r"\w+", value)
    if first.isalpha():
        return _permute_date(value, cipher, ("month", "day", "year"))
    if len(first) == 4:
        return _permute_date(value, cipher, ("year", "month", "day"))
    if second.isalpha() or "." in value:
        return _permute_date(value, cipher, ("day", "month", "year"))
    if int(first) <= 12:
        return _permute_date(value, cipher, ("month", "day", "year"))
    return _permute_date(value, cipher, ("day", "month", "year"), earliest_day=13)


def _permute_date(
    value: str, cipher: FeistelCipher, order: tuple, earliest_day: int = 1
) -> str | None:
    """Permute a date, giving the same result in all formats that can represent every date.

    More restrictive formats use cycle walking until the field widths match the original and the day
    is at least `earliest_day`, since an earlier day would be parsed with a different field order.
    """
    fields = dict(zip(order, re.findall(r"\w+", value)))
    try:
        candidate = date(
            **{part: _parse_date_field(field) for part, field in fields.items()}
        )
    except ValueError:
        return None
    if candidate.toordinal() not in DATE_ORDINALS:
        return None
    while True:
        candidate = date.fromordinal(
            *cipher.permute_fields([candidate.toordinal()], [DATE_ORDINALS], "date")
        )
        formatted = [
            _format_date_field(field, getattr(candidate, part))
            for part, field in fields.items()
        ]
        widths_match = all(
            len(new) == len(old) for new, old in zip(formatted, fields.values())
        )
        if widths_match and candidate.day >= earliest_day:
            return re.sub(r"\w+", "{}", value).format(*formatted)


def _parse_date_field(field: str) -> int:
    return int(field) if field.isdigit() else SHORT_MONTHS.index(field[:3]) + 1


def _format_date_field(field: str, value: int) -> str:
    if field.isdigit():
        return str(value).zfill(len(field))
    return (SHORT_MONTHS if len(field) == 3 else MONTHS)[value - 1]


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an email's local part, preserving punctuation, letter case and the domain."""
    local_part, _, domain = value.partition("@")
    lowered = local_part.lower()
    alphabets = [
        digits if c in digits else ascii_lowercase if c.isalpha() else c
        for c in lowered
    ]
    permuted = cipher.permute_fields(lowered, alphabets, f"email {domain.lower()}")
    cased = (
        new.upper() if old.isupper() else new for old, new in zip(local_part, permuted)
    )
    return f"{''.join(cased)}@{domain}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, new_digits: str) -> str:
    digit_iter = iter(new_digits)
    return "".join(
        next(digit_iter) if character in digits else character for character in value
    )


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.permute_fields(number, [digits] * len(number), tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02}"


# Payment card prefixes. These exclude years, so a year before a card is not matched as its start.
_CARD_PREFIX_PATTERN = "2[2-7]|[3-6]"
_CARD_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS + SHORT_MONTHS)})"
_DATE_PATTERNS = (
    r"\d{4}[-/]\d\d?[-/]\d\d?",
    r"\d\d?\.\d\d?\.\d{4}",
    r"\d\d?/\d\d?/\d{4}",
    rf"\d\d?[ /-]{_MONTH_PATTERN}[ /-]\d{{4}}",
    rf"{_MONTH_PATTERN}\.? \d\d?,? \d{{4}}",
)
# Maps each PII kind to its regex and the function that validates and pseudonymizes a match.
FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        "|".join(
            rf"(?:{c})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()
        ),
        _pseudonymize_iban,
    ),
    "card": (
        f"(?={_CARD_PREFIX_PATTERN})(?:{_CARD_NUMBER_PATTERN})",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": ("|".join(_DATE_PATTERNS), _pseudonymize_date),
}
_ANY_FORMAT_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()
)
# A match must not be part of a longer word or decimal number, but may be followed by an ISO time.
PII_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{_ANY_FORMAT_PATTERN})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))",
    re.ASCII,
)
