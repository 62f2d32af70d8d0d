"""Personal data in texts by anchor expansion.

An Aho-Corasick automaton finds the places where personal data can stand: at-signs, digits,
plus signs, URL schemes, the first letters and digit of an IBAN, and words that announce an account number. From each anchor a small
parser expands to the boundaries of the item and checks it. Text without anchors, nearly all
of it, is never looked at twice.

Kinds: `email`, `ip`, `card` (16 to 19 digits with a valid Luhn sum), `phone` (plus sign, 8 to
15 digits), `url` (a web or mail address with its scheme) and `account` (an IBAN with its country's
length and valid check digits, or the identifier after a cue such as "account no."). Items of one kind never
overlap; those of different kinds may.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "mailto:")
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte")

# Characters of an international bank account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_URL_REST = re.compile(r"[^\s<>\"'\x00-\x1f]+")
_IBAN = {
    country: re.compile(rf"(?i:{country})[0-9]{{2}}(?: ?[A-Za-z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for country, length in IBAN_LENGTHS.items()
}
_AFTER_CUE = re.compile(r"(?i:\s*(?:no|nr|number|num)\b\.?)?\s*[:#=]?\s*(?=[A-Za-z]{0,4}[0-9])([A-Za-z0-9]+(?:[ -][0-9]+)*)")


def _backwards(text: str, at: int, allowed: frozenset, limit: int) -> int:
    while at > limit and text[at - 1] in allowed:
        at -= 1
    return at


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str, at: int) -> tuple[int, int, bool] | None:
    """The bank account number that begins at a place, as long as its country has them."""
    pattern = _IBAN.get(text[at : at + 2].upper())
    found = pattern and pattern.match(text, at)
    if not found:
        return None
    value = found[0].replace(" ", "").upper()
    valid = int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1
    return (*found.span(), True) if valid else None


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start, domain = _backwards(text, at, _LOCAL, free), _DOMAIN.match(text, at)
    return (start, domain.end(), True) if domain and start < at else None


def _address(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    quad = _QUAD.match(text, _backwards(text, at, _DIGITS, free))
    if quad is None:
        return None
    parts = [p.lstrip("0") or "0" for p in quad.groups()]
    return *quad.span(), all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    run = _NUMBER.match(text, at)
    if run is None:
        return None
    digits = _NOT_DIGIT.sub("", run[0]) if run.end() - at >= 16 else ""
    return *run.span(), 16 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    run = _PHONE.match(text, at)
    return run and (*run.span(), 8 <= len(_NOT_DIGIT.sub("", run[0])) <= 15)


def _url(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    scheme = next(s for s in SCHEMES if text[at : at + len(s)].lower() == s)
    rest = _URL_REST.match(text, at + len(scheme))
    end = at + len(scheme) + len(rest[0].rstrip(".,;:!?)]}")) if rest else 0
    return (at, end, True) if end > at + len(scheme) else None


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    if at and text[at - 1].isalnum():
        return None
    cue = next((c for c in CUES if text[at : at + len(c)].lower() == c), None)
    if cue is None:
        return _iban(text, at)
    found = _AFTER_CUE.match(text, at + len(cue))
    if found is None:
        return None
    return _iban(text, found.start(1)) or (*found.span(1), 6 <= sum(c in _DIGITS for c in found[1]) <= 20)


_PARSERS = {"email": _email, "ip": _address, "card": _card, "phone": _phone, "url": _url, "account": _account}


def _automaton() -> ahocorasick.Automaton:
    """Each anchor with the kinds that may stand there and the anchor's length."""
    anchors = {"@": ("email",), "+": ("phone",)}
    anchors |= {d: ("card",) for d in _DIGITS} | {f"{d}.": ("ip",) for d in _DIGITS}
    anchors |= {f"{country}{d}": ("account",) for country in IBAN_LENGTHS for d in _DIGITS}
    anchors |= dict.fromkeys(SCHEMES, ("url",)) | dict.fromkeys(CUES, ("account",))
    out = ahocorasick.Automaton()
    for anchor, kinds in anchors.items():
        for form in {anchor, anchor.lower(), anchor.upper(), anchor.capitalize()}:
            out.add_word(form, (kinds[0], len(form)))
    out.make_automaton()
    return out


def find_spans(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Start and end of each item, by kind. What a parser has consumed, valid or not, isn't
    searched again for the same kind."""
    found: dict[str, list[tuple[int, int]]] = defaultdict(list)
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(text):
        at = last + 1 - length
        if at < free[kind]:
            continue
        item = _PARSERS[kind](text, at, free[kind])
        if item:
            start, free[kind], valid = item
            if valid:
                found[kind].append((start, free[kind]))
    return found


def _spans(texts: pa.Array) -> pa.Array:
    automaton, offsets, rows = _automaton(), [0], []
    for text in texts:
        found = find_spans(text.as_py() or "", automaton)
        rows += [(kind, start, end) for kind in KINDS for start, end in found[kind]]
        offsets.append(len(rows))
    kinds, starts, ends = zip(*rows) if rows else ((), (), ())
    items = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        names=["kind", "start", "end"],
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def personal_data_spans(text: Column) -> Column:
    """All items of a whole text as an array of (kind, start, end), ordered by kind as in
    `KINDS` and then by start. Positions count characters; the end is exclusive. A null or
    empty text has none."""
    return F.arrow_udf(_spans, "array<struct<kind: string, start: int, end: int>>")(text)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document. `base_sha256` is a digest
    of the e-mail, address, card and phone spans, for comparing two runs without their texts."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data_spans(F.col("text")).alias("spans"))
    base = _of_kinds(F.col("spans"), *PATTERN_KINDS)
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
