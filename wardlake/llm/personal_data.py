"""Detect personal data (PII) using regex matching, checksum validation and context scoring."""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.spans import (
    Pattern,
    Span,
    merge_spans,
    find_validated_matches,
    scan_documents,
)

CUE_BONUS = 0.35
DOUBT_PENALTY = 0.25
# Context words that suggest a match is a non-personal identifier or a placeholder.
DOUBTS = frozenset(
    "dummy example invoice isbn order sample serial sku tracking version".split()
)


@dataclass(frozen=True, kw_only=True)
class Recognizer(Pattern):
    """A pattern with a base `score` for validated matches and context words (`cues`) that boost it.

    If `always_reported` is set, matches are kept regardless of their score.
    """

    score: float
    cues: str
    always_reported: bool = False

    def rate(self, match: re.Match, context_chars: int) -> float:
        """Score a match using the words within `context_chars` characters on either side."""
        text, (start, end) = match.string, match.span()
        context = f"{text[max(0, start - context_chars) : start]} {text[end : end + context_chars]}"
        words = set(re.findall(r"[^\W\d_]+", context.lower()))
        bonus = 0 if words.isdisjoint(self.cues.split()) else CUE_BONUS
        penalty = 0 if words.isdisjoint(DOUBTS) else DOUBT_PENALTY
        return round(min(1.0, max(0.0, self.score + bonus - penalty)), 6)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn (mod 10) checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the mod 97 checksum used by IBANs (ISO 7064)."""
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: re.Match) -> bool:
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return False
    return True


def _is_card(match: re.Match) -> bool:
    return 12 <= len(digits := _digits(match)) <= 19 and passes_luhn(digits)


def _is_iban(match: re.Match) -> bool:
    return 15 <= len(account := match[0].replace(" ", "")) <= 34 and passes_mod97(
        account
    )


def _is_ssn(match: re.Match) -> bool:
    area, group, serial = map(int, match[0].split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_nhs_number(match: re.Match) -> bool:
    return (
        sum((10 - index) * int(digit) for index, digit in enumerate(_digits(match)))
        % 11
        == 0
    )


_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_ADDRESS_CUES = "address client host ip login server"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        opening="[A-Za-z0-9._%+-]",
        score=0.8,
        cues="contact correo courriel email mail mailto",
        always_reported=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        _is_ipv4,
        opening="[0-9]",
        score=0.6,
        cues=_ADDRESS_CUES,
        always_reported=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _is_card,
        score=0.65,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        always_reported=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
        score=0.6,
        cues=_PHONE_CUES,
        always_reported=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        _is_iban,
        score=0.8,
        cues="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_ssn,
        score=0.5,
        cues="security social ssn",
    ),
    Recognizer(
        "npi",
        r"\b[12][0-9]{9}\b",
        # NPIs use the Luhn checksum with the health industry prefix 80840.
        lambda match: passes_luhn(f"80840{match[0]}"),
        score=0.3,
        cues="npi physician prescriber provider",
    ),
    Recognizer(
        "nhs",
        r"\b[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}\b",
        _is_nhs_number,
        score=0.3,
        cues="nhs patient",
    ),
    Recognizer(
        "tel",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "birthdate",
        r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        score=0.2,
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    Recognizer(
        "ipv6",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        _is_ipv6,
        score=0.6,
        cues=_ADDRESS_CUES,
    ),
)
CORE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
    redact: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, plus its `redacted` text if `redact` is set.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `score`. Spans are
    sorted by start, then by recognizer order, and different kinds may overlap. Spans that aren't
    `always_reported` must reach `min_score`, and are dropped if contained in one that is.

    A null or empty text has no spans. Rows are scanned independently in linear time, so duplicate
    rows, null ids and very long texts need no special handling. Other columns are ignored.
    """

    def find_spans(texts: pa.Array) -> dict[int, list[Span]]:
        core_spans = defaultdict(list)
        extra_spans = defaultdict(list)
        for row, recognizer, match in find_validated_matches(texts, recognizers):
            span = Span(
                recognizer.kind, *match.span(), recognizer.rate(match, context_chars)
            )
            if recognizer.always_reported:
                core_spans[row].append(span)
            elif span.score >= min_score:
                extra_spans[row].append(span)
        return {
            row: merge_spans(core_spans[row], extra_spans[row])
            for row in {*core_spans, *extra_spans}
        }

    return scan_documents(docs, find_spans, redact)
