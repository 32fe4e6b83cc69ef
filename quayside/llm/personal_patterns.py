"""Candidate PII span extraction and the weak labelers that vote on each candidate.

All searches run in linear time in the text length. Offsets are in code points; end offsets are exclusive.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret", "name")

PERSONAL, HARMLESS = 1, -1

_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(
    r"[0-9(](?<![^\W_].)(?:[0-9]{8,}+|[0-9]{0,7}+(?:(?:\) ?|[ .-])[0-9]{1,8}+(?![0-9]))*)(?![^\W_])"
)
_CODE = re.compile(r"[A-Za-z0-9_+/-]{20,}+")
_ASSIGNED_VALUE = re.compile(
    r"""(?:=|:(?= ?["']?[^\s"'0-9]{0,40}+[0-9])) ?["']?(?P<value>[^\s"',;]{6,}+)"""
)
_NAME = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{1,20}+(?: [A-ZÀ-Þ][a-zß-ÿ]{1,20}+){1,3}(?!\w)"
)
_ID_FORMAT = re.compile(
    r"\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}|\d{3}-\d{2}-\d{4}|0\d(?:[ .]\d{2}){4}"
)
_CARD_FORMAT = re.compile(r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}")
_DATE_OR_QUANTITY = re.compile(
    r"\d{4}-\d\d-\d\d.*|\d\d?([.-])\d\d?\1\d{4}|\d+\.\d+|\d{1,3}(?:[ .]\d{3})+|\d{4}-\d{4}"
)
_WORD = re.compile(r"[^\W\d_]+")

# Gazetteers: common given and family names, place and organization suffixes, and API key prefixes.
_GIVEN_NAMES = frozenset(
    "ahmed alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david elena "
    "elizabeth emily emma fatima francisco hans isabel james jane javier jean jennifer john jose josé juan julia "
    "jürgen klaus laura linda luis manuel maria marie maría mary michael michel mohammed monika nathalie olivia "
    "patricia paul peter pierre priya richard robert sabine sarah sophie stefan susan thomas ursula wei william "
    "wolfgang".split()
)
_FAMILY_NAMES = frozenset(
    "anderson becker bernard brown chen davis dubois durand fernández fischer garcia garcía gonzález johnson "
    "jones khan kim kumar lee leroy lópez martin martínez meyer miller moreau müller nguyen patel petit pérez "
    "rodríguez schmidt schneider singh smith sánchez taylor wagner wang weber williams wilson zhang".split()
)
_PLACE_AND_ORG_WORDS = frozenset(
    "agency association avenue bank city college commons company corporation council county court department "
    "foundation group institute island kingdom lake licence license ministry museum office park republic river "
    "road school society software states street union university".split()
)
_KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context cues: preceding words that suggest a span is PII (by kind), and those that suggest it is not.
_CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "secret": "apikey auth bearer credential key passwd password pwd secret token",
    "name": "am dear dr frau herr madame monsieur mr mrs ms name named patient prof regards señor señora signed",
}
_CUES["number"] = (
    f"{_CUES['card']} {_CUES['phone']} account compte cuenta iban konto passport security ssn"
)
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_NEGATIVE_CUES = frozenset(
    "build checksum commit digest doi ean hash invoice isbn issn order revision section serial sha sku timestamp "
    "tracking version".split()
)
_PLACE_CUES = frozenset(("at", "in", "near", "the"))


class Span(NamedTuple):
    """A text range containing detected or potential PII of one of the ``KINDS``."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A candidate span with its matched text and lowercased context words."""

    span: Span
    value: str
    before: list[str]
    after: list[str]


class Labeler(NamedTuple):
    """A labeling function that emits ``vote`` when ``applies`` is true and abstains otherwise.

    ``prior`` is its assumed accuracy before any votes are observed.
    """

    applies: Callable[[Candidate], bool]
    vote: int
    prior: float


def base_spans(text: str) -> list[Span]:
    """Return each base kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans.extend(
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidates for base spans, codes, assigned values, long numbers and capitalized word sequences."""
    spans = base_spans(text)
    secrets = _find_secrets(text, _blank_spans(text, spans))
    remaining_text = _blank_spans(text, spans + secrets)
    if _DIGIT.search(remaining_text):
        numbers = _NUMBER.finditer(remaining_text)
        spans += [
            Span("number", *match.span())
            for match in numbers
            if 7 <= len(_extract_digits(match[0])) <= 34
        ]
    spans += secrets
    spans += [Span("name", *match.span()) for match in _NAME.finditer(remaining_text)]
    for span in spans:
        before = _WORD.findall(text[max(span.start - 40, 0) : span.start].lower())
        after = _WORD.findall(text[span.end : span.end + 20].lower())
        yield Candidate(span, text[span.start : span.end], before[-3:], after[:1])


def _matches_base_pattern(found: Candidate) -> bool:
    return found.span.kind in BASE_KINDS


def _has_known_format(found: Candidate) -> bool:
    match = _ID_FORMAT.fullmatch(found.value) or _CARD_FORMAT.fullmatch(found.value)
    return bool(match) and not _follows_negative_cue(found)


def _has_check_digit(found: Candidate) -> bool:
    digits = (
        _extract_digits(found.value) if found.span.kind in ("card", "number") else []
    )
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_date_or_quantity(found: Candidate) -> bool:
    return found.span.kind == "number" and bool(
        _DATE_OR_QUANTITY.fullmatch(found.value)
    )


def _is_repetitive(found: Candidate) -> bool:
    words = found.value.split()
    return (
        len(set(words)) < len(words)
        if found.span.kind == "name"
        else len(set(found.value) - set(" .-")) <= 2
    )


def _has_given_name(found: Candidate) -> bool:
    return not _GIVEN_NAMES.isdisjoint(_WORD.findall(found.value.lower())[:-1])


def _has_family_name(found: Candidate) -> bool:
    return not _FAMILY_NAMES.isdisjoint(_WORD.findall(found.value.lower())[1:])


def _is_place_or_org(found: Candidate) -> bool:
    return not _PLACE_AND_ORG_WORDS.isdisjoint(found.value.lower().split())


def _has_key_prefix(found: Candidate) -> bool:
    return found.value.startswith(_KEY_PREFIXES)


def _follows_cue(found: Candidate) -> bool:
    context_words = (
        [*found.before[-1:], found.value.split()[0].lower()]
        if found.span.kind == "name"
        else found.before
    )
    return not _CUE_WORDS[found.span.kind].isdisjoint(context_words)


def _follows_negative_cue(found: Candidate) -> bool:
    if found.span.kind == "name":
        return not _PLACE_CUES.isdisjoint(found.before[-1:])
    return not _NEGATIVE_CUES.isdisjoint(found.before[-2:])


def _lacks_pii_signals(found: Candidate) -> bool:
    checks = (
        _matches_base_pattern,
        _has_known_format,
        _has_given_name,
        _has_key_prefix,
        _follows_cue,
    )
    return not any(check(found) for check in checks)


LABELERS = {
    "base pattern": Labeler(_matches_base_pattern, PERSONAL, 0.95),
    "known grouping": Labeler(_has_known_format, PERSONAL, 0.85),
    "check digit": Labeler(_has_check_digit, PERSONAL, 0.85),
    "date or quantity": Labeler(_is_date_or_quantity, HARMLESS, 0.95),
    "monotonous": Labeler(_is_repetitive, HARMLESS, 0.99),
    "given name": Labeler(_has_given_name, PERSONAL, 0.85),
    "family name": Labeler(_has_family_name, PERSONAL, 0.8),
    "place or body": Labeler(_is_place_or_org, HARMLESS, 0.97),
    "key prefix": Labeler(_has_key_prefix, PERSONAL, 0.95),
    "cue": Labeler(_follows_cue, PERSONAL, 0.85),
    "counter-cue": Labeler(_follows_negative_cue, HARMLESS, 0.9),
    "plain prose": Labeler(_lacks_pii_signals, HARMLESS, 0.9),
}


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matching backwards from each ``@`` avoids trying a local part at every position."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)


def _find_secrets(text: str, masked_text: str) -> list[Span]:
    """Return spans for assigned values and long codes, excluding those fully covered by base spans."""
    assignments = [
        match
        for match in _ASSIGNED_VALUE.finditer(text)
        if not _is_labelled_number(text, match)
    ]
    spans = [Span("secret", *match.span("value")) for match in assignments]
    if _DIGIT.search(text):
        codes = _CODE.finditer(_blank_spans(text, spans))
        spans += [
            Span("secret", *match.span()) for match in codes if _is_code(match[0])
        ]
    return sorted(span for span in spans if masked_text[span.start : span.end].strip())


def _is_labelled_number(text: str, assignment: re.Match) -> bool:
    """Check for a long number after a cue such as "phone" or "account", which counts as a number, not a secret."""
    value = assignment["value"].rstrip(".")
    if not (_NUMBER.fullmatch(value) and 7 <= len(_extract_digits(value)) <= 34):
        return False
    label = _WORD.findall(
        text[max(assignment.start() - 40, 0) : assignment.start()].lower()
    )[-1:]
    return not _CUE_WORDS["number"].isdisjoint(label)


def _blank_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        parts += [text[offset:start], "\n" * (end - max(start, offset))]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _extract_digits(value: str) -> list[str]:
    return _DIGIT.findall(value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_code(value: str) -> bool:
    return bool(_DIGIT.search(value) and _WORD.search(value))


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
