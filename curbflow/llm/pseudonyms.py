"""Format-preserving pseudonyms for personal data and secrets in texts.

Each value found is read as a row of digits and letters. A keyed Feistel network permutes all values
of the same format, so a value becomes another of its format, the same one in every document, and
different values stay different. Values are validated before: card numbers and IBANs by their
check digits, dates by the calendar, addresses and phone numbers by their ranges. Pseudonyms
pass the same validation.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.common import map_rows, read_table

ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099
KEY_SETTING = "spark.curbflow.pseudonymKey"
#: Names of the months in English, German, French and Spanish, then the English short forms.
MONTHS = [
    "January February March April May June July August September October November December".split(),
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(),
]


@lru_cache(maxsize=4096)
def _alphabet(character: str) -> str:
    """The digits or letters that may replace a character: those of its kind and script, or none for other characters."""
    for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if character in alphabet:
            return alphabet
    if character.isascii() or not character.isalnum():
        return ""
    block, kind = ord(character) & ~0xFF, unicodedata.category(character)
    return "".join(c for c in map(chr, range(max(block, 0x80), block + 0x100)) if unicodedata.category(c) == kind)


class Feistel:
    """A keyed permutation of rows of numbers, each below its own bound."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def permute(self, values: list[int], bounds: list[int], kind: str) -> list[int]:
        """Each round adds a keyed function of one half to the other half. A single number is shifted."""
        values, half = list(values), len(values) // 2
        sides = [range(half), range(half, len(values))]
        for r in range(ROUNDS):
            source, target = sides[r % 2], sides[1 - r % 2]
            told = f"{kind}|{r}|{bounds}|{[values[i] for i in source]}".encode()
            stream = b"".join(hashlib.blake2b(told + b"|%d" % k, key=self.key).digest() for k in range(len(target) // 16 + 1))
            for n, i in enumerate(target):
                values[i] = (values[i] + int.from_bytes(stream[4 * n:4 * n + 4], "little")) % bounds[i]
        return values

    def characters(self, text: str, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute the digits and letters of ``text`` within their kinds and scripts, again until the result is valid.

        Since ``text`` is valid itself, the walk ends, and different texts get different results.
        """
        places = [(i, a) for i, c in enumerate(text) if (a := _alphabet(c))]
        while True:
            changed = self.permute([a.index(text[i]) for i, a in places], [len(a) for _, a in places], kind)
            shown = list(text)
            for (i, a), v in zip(places, changed, strict=True):
                shown[i] = a[v]
            text = "".join(shown)
            if valid(text):
                return text


def _luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in turn."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), pattern)


def _card(feistel: Feistel, match: re.Match) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if not 13 <= len(digits) <= 19 or _luhn_digit(digits[:-1]) != digits[-1] or digits.count(digits[0]) == len(digits):
        return None
    changed = feistel.characters(digits[:-1], "card", lambda t: t.count(t[0]) < len(t))
    return _refill(match[0], changed + _luhn_digit(changed))


def _iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _iban(feistel: Feistel, match: re.Match) -> str | None:
    plain = match[0].replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_remainder(plain[4:] + plain[:4]) != 1:
        return None
    account = feistel.characters(plain[4:], "iban")
    changed = iter(f"{plain[:2]}{98 - _iban_remainder(account + plain[:2] + '00'):02d}{account}")
    return "".join(c if c == " " else next(changed) for c in match[0])


def _phone(feistel: Feistel, match: re.Match) -> str | None:
    code, rest = match["code"] or "", match[0][len(match["code"] or ""):]
    digits = re.sub(r"\D", "", rest)
    if code in ("0", "(0"):
        return code + _refill(rest, feistel.characters(digits, "phone", lambda t: t[0] > "0")) if 8 <= len(digits) <= 11 else None
    if not 7 <= len(digits) <= 12 or not code and len(digits) != 10:
        return None
    american = code.strip(" -.") in ("", "+1") and len(digits) == 10
    valid = lambda t: not american or t[0] > "1" and t[3] > "1"
    return code + _refill(rest, feistel.characters(digits, "phone", valid)) if valid(digits) else None


def _social(feistel: Feistel, match: re.Match) -> str | None:
    valid = lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"
    return feistel.characters(match[0], "social", valid) if valid(match[0]) else None


def _address(feistel: Feistel, match: re.Match) -> str | None:
    parts = [int(p) for p in match[0].split(".")]
    if max(parts) > 255 or parts[0] == 0:
        return None
    parts = feistel.permute(parts, [256] * 4, "address")
    while parts[0] == 0:
        parts = feistel.permute(parts, [256] * 4, "address")
    return ".".join(map(str, parts))


def _address6(feistel: Feistel, match: re.Match) -> str | None:
    """The first group, which tells the kind of network, stays. Equal addresses are linked however they are written."""
    try:
        number = int(IPv6Address(match[0]))
    except ValueError:
        return None
    first, *groups = (number >> shift & 0xFFFF for shift in range(112, -1, -16))
    if not (0x2000 <= first < 0x4000 or 0xFC00 <= first < 0xFE00 or 0xFE80 <= first < 0xFEC0):
        return None
    changed = 0
    for group in [first, *feistel.permute(groups, [65536] * 7, f"address6 {first}")]:
        changed = changed << 16 | group
    return str(IPv6Address(changed))


def _other_day(feistel: Feistel, year: int, month: int, day: int, valid: Callable[[date], bool] = lambda _: True) -> date | None:
    """The day that stands for another one; None if there is no such day or it lies outside the years covered."""
    try:
        number = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    allowed = lambda t: int(t) < DAYS and valid(FIRST_DAY + timedelta(days=int(t)))
    return FIRST_DAY + timedelta(days=int(feistel.characters(f"{number:05d}", "date", allowed)))


def _date(feistel: Feistel, match: re.Match) -> str | None:
    form = "ymd" if match["y"] else "dmy"
    written = {k: match[k] or match[k + "2"] for k in "ymd"}
    year, month, day = (int(written[k]) for k in "ymd")
    if form == "dmy" and month > 12:
        form, month, day = "mdy", day, month
    # A date with the month first is only told by its day, so its pseudonym has a day above 12, too.
    changed = _other_day(feistel, year, month, day, lambda d: form != "mdy" or d.day > 12)
    if changed is None:
        return None
    width = min(len(written["m"]), len(written["d"]))
    shown = {"y": f"{changed.year:04d}", "m": f"{changed.month:0{width}d}", "d": f"{changed.day:0{width}d}"}
    return (match["s"] or match["s2"]).join(shown[k] for k in form)


def _named_date(feistel: Feistel, match: re.Match) -> str | None:
    """A date with the name of its month gets another name of the same language, in the same case."""
    day, name = ("d", "n") if match["n"] else ("d2", "n2")
    written = match[name]
    names, month = next((names, i) for names in MONTHS for i, n in enumerate(names) if n.lower() == written.lower())
    changed = _other_day(feistel, int(match["y"] or match["y2"]), month + 1, int(match[day]))
    if changed is None:
        return None
    other = names[changed.month - 1]
    other = other.upper() if written.isupper() else other.lower() if written.islower() else other.capitalize()
    parts = {day: f"{changed.day:0{2 if match[day][0] == '0' else 1}d}", name: other, "y" if match["y"] else "y2": f"{changed.year:04d}"}
    text, at = "", match.start()
    for group in sorted(parts, key=match.start):
        text += match.string[at:match.start(group)] + parts[group]
        at = match.end(group)
    return text


def _email(feistel: Feistel, match: re.Match) -> str:
    return feistel.characters(match["name"], "email") + match["host"]


def _secret(feistel: Feistel, match: re.Match) -> str:
    return match["before"] + feistel.characters(match["value"], "secret")


_MONTH = "|".join(sorted({name for names in MONTHS for name in names}, key=lambda n: (-len(n), n)))

#: What is looked for, in this order; a value stays if neither it nor a shorter one in its place passes validation.
KINDS: list[tuple[str, re.Pattern, Callable[[Feistel, re.Match], str | None]]] = [
    ("secret", re.compile(r"""(?P<before>\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\b["']?\s*[=:]\s*["']?)(?P<value>[^\s"',;]{6,})"""), _secret),
    ("secret", re.compile(r"(?P<before>\b(?=(?:AKIA|ASIA|ghp_|xox[bp]-|sk-)))(?P<value>[A-Za-z0-9_-]{20,})"), _secret),
    ("email", re.compile(r"(?P<name>(?<![\w.+%-])[\w.+%-]+)(?P<host>@[\w-]+(?:\.[\w-]+)+)"), _email),
    ("iban", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _iban),
    ("card", re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"), _card),
    ("date", re.compile(r"(?<![\w./-])(?:(?P<y>\d{4})(?P<s>[-/.])(?P<m>\d\d)(?P=s)(?P<d>\d\d)|(?P<d2>\d\d?)(?P<s2>[-/.])(?P<m2>\d\d?)(?P=s2)(?P<y2>\d{4}))(?![\w/-])"), _date),
    ("date", re.compile(rf"(?i)(?<![\w./-])(?:(?P<d>\d\d?)(?:\.|st|nd|rd|th|er)? (?:de |of )?(?P<n>{_MONTH})\.?,? (?:de |del )?(?P<y>\d{{4}})"
                        rf"|(?P<n2>{_MONTH})\.? (?P<d2>\d\d?)(?:st|nd|rd|th)?,? (?P<y2>\d{{4}}))(?![\w/-])"), _named_date),
    ("address", re.compile(r"(?<![\w:.])[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])"), _address6),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"), _address),
    ("social", re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"), _social),
    # After the 0 that starts a number within a country, or after a country code, digits come in groups of any size.
    ("phone", re.compile(r"(?<![\w.,:/+-])(?P<code>\(?0)[1-9]\d{0,4}(?:\)[ ./-]?|[ ./-])?\d{2,8}(?:[ .-]?\d{2,4}){0,4}(?![\w/-]|[.,]\d)"), _phone),
    ("phone", re.compile(r"(?<![\w+])(?P<code>\+\d{1,3}[ .-])(?:\(0\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){2,5}(?![\w-])"), _phone),
    ("phone", re.compile(r"(?<![\w+])(?P<code>\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"), _phone),
]
MAY_HOLD = re.compile(r"[0-9@]|(?i:passw|pwd|secret|token|key)")


def _from_long_to_short(pattern: re.Pattern, match: re.Match) -> Iterator[re.Match]:
    """``match``, then those that start at the same place and end before one of its spaces or hyphens.

    A card number may be followed by its expiry date, an IBAN by a word in capitals.
    """
    yield match
    a, b = match.span()
    for end in range(b - 1, a, -1):
        if match.string[end] in " -" and (shorter := pattern.fullmatch(match.string, a, end)):
            yield shorter


def pseudonymise(text: str, feistel: Feistel) -> tuple[str, int]:
    """The text with its personal values replaced, and how many were. Values never overlap."""
    if not MAY_HOLD.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))
    for _, pattern, replace in KINDS:
        at = 0
        while match := pattern.search(text, at):
            at = match.start() + 1
            for shorter in _from_long_to_short(pattern, match):
                a, b = shorter.span()
                if not any(taken[a:b]) and (changed := replace(feistel, shorter)) is not None:
                    taken[a:b] = b"\1" * (b - a)
                    found.append((a, b, changed))
                    at = b
                    break
    parts, at = [], 0
    for a, b, changed in sorted(found):
        parts += [text[at:a], changed]
        at = b
    return "".join([*parts, text[at:]]), len(found)


def session_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.curbflow.pseudonymKey``, or a random one for this run."""
    return spark.conf.get(KEY_SETTING, "").encode() or secrets.token_bytes(32)


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced and their number in ``n_replaced``. A null text stays null."""

    def replace(batch: pa.RecordBatch):
        feistel = Feistel(key)
        done = [(None, 0) if t is None else pseudonymise(t, feistel) for t in batch.column("text").to_pylist()]
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns["text"] = pa.array([t for t, _ in done], pa.string())
        columns["n_replaced"] = pa.array([n for _, n in done], pa.int32())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    columns = [c for c in docs.columns if c != "n_replaced"]
    return map_rows(docs.select(columns), replace, docs.select(columns).withColumn("n_replaced", F.lit(0)).schema)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data and secrets."""
    return pseudonymised(read_table(spark, data_dir, "documents").select("doc_id", "text"), session_key(spark))
