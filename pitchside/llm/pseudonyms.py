"""Pseudonyms for personal data that keep its format.

Numbers and dates that pass their format's own check are permuted within the
format by a keyed Feistel network: a card number stays a valid card number, a
date a date. Equal values get equal pseudonyms in every document, and the key
turns them back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from datetime import date
from hashlib import blake2b
from secrets import token_bytes

from pyspark.sql import DataFrame

from pitchside.llm.batches import map_texts

FORMATS = {  # tried in this order at each place
    "email": r"[A-Za-z0-9][\w.+-]*@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": r"(?:19|20)\d\d(?P<d>[-/.])[01]\d(?P=d)[0-3]\d",
    "day": r"[0-3]\d(?P<y>[-/.])[0-3]\d(?P=y)(?:19|20)\d\d",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "card": r"\d{13,19}|\d{4}(?P<c>[ -])(?:\d{4}(?P=c)\d{4}(?P=c)\d{4}|\d{6}(?P=c)\d{4,5}|\d{5}(?P=c)\d{6})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?\d{0,3}[ .-]?\(?\d{3}\)?[ .-])?\d{3}[ .-]\d{4}",
    "abroad": r"\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,5}\)?){2,5}",
}


def _pattern(formats: dict[str, str]) -> re.Pattern:
    either = "|".join(f"(?P<{kind}>{form})" for kind, form in formats.items())
    return re.compile(rf"(?<![\w@+])(?<!\d[.-])(?:{either})(?![\w@]|\.\d)", re.ASCII)


PATTERN = _pattern(FORMATS)
LATER = {kind: _pattern(dict(list(FORMATS.items())[k:])) for k, kind in enumerate(FORMATS, 1) if k < len(FORMATS)}
ODD_CARD = _pattern({"card": r"\d(?:[ -]?\d){12,18}"})  # in groups that cards rarely have
GROUP, IP = re.compile(r"\D*\d+", re.ASCII), re.compile(FORMATS["ip"], re.ASCII)
FIRST, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

LATE_DAYS = [k for k in range(DAYS) if date.fromordinal(FIRST + k).day > 12]  # written month first, no day-first date
COUNTRY = re.compile(r"\+\d{1,3}[ .-]|\+1(?=\D|\d{3}\D)|\+\d\d|\d{1,3}[ .-](?=\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$)", re.ASCII)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed one-to-one map of 0 to ``size`` - 1 onto itself."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, order = (1 << half) - 1, range(8)
    while True:
        a, b = value >> half, value & mask
        for k in reversed(order) if back else order:
            source = a if back else b
            digest = blake2b(f"{tweak}:{size}:{k}:{source}".encode(), key=key, digest_size=16).digest()
            f = int.from_bytes(digest, "big") & mask
            a, b = (b ^ f, a) if back else (b, a ^ f)
        value = a << half | b
        if value < size:  # else walk on along the cycle
            return value


def luhn(digits: str) -> int:
    """Check digit for ``digits``."""
    return -sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits))) % 10


def iban_check(iban: str) -> str:
    """The two check digits that belong to ``iban``, whatever it has in their place."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in iban[4:] + iban[:2] + '00')) % 97:02}"


def _spelled(text: str, key: bytes, tweak: str, back: bool) -> str:
    """Letters and digits permuted, each within its kind; the rest stays."""
    kinds = [next((x for x in (("0", 10), ("a", 26), ("A", 26)) if x[0] <= c < chr(ord(x[0]) + x[1])), None) for c in text]
    number, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind:
            number, size = number * kind[1] + ord(c) - ord(kind[0]), size * kind[1]
    number, out = permute(number, size, key, tweak, back), []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            number, k = divmod(number, kind[1])
            c = chr(ord(kind[0]) + k)
        out.append(c)
    return "".join(reversed(out))


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym, or None if it fails its format's check."""
    if kind == "ip":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255 or any(str(a) != b for a, b in zip(parts, value.split("."))):
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "date":
        try:
            day = date(int(value[:4]), int(value[5:7]), int(value[8:])).toordinal() - FIRST
        except ValueError:
            return None
        return date.fromordinal(FIRST + permute(day, DAYS, key, kind, back)).strftime(f"%Y{value[4]}%m{value[4]}%d")
    if kind == "day":  # day first, or month first where only that is a date
        a, b, year = int(value[:2]), int(value[3:5]), int(value[6:])
        sign, days = value[2], LATE_DAYS if b > 12 else range(DAYS)
        try:
            day = date(year, *((a, b) if b > 12 else (b, a))).toordinal() - FIRST
        except ValueError:
            return None
        new = date.fromordinal(FIRST + days[permute(bisect_left(days, day), len(days), key, f"{kind}{len(days)}", back)])
        return new.strftime(f"%m{sign}%d{sign}%Y" if b > 12 else f"%d{sign}%m{sign}%Y")
    if kind == "iban":
        plain = value.replace(" ", "")
        if iban_check(plain) != plain[2:4]:
            return None
        new = plain[:2] + "00" + _spelled(plain[4:], key, kind, back)
        new = iter(new[:2] + iban_check(new) + new[4:])
        return "".join(c if c == " " else next(new) for c in value)
    if kind == "ssn":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        rest, serial = divmod(permute(number, 898 * 99 * 9999, key, kind, back), 9999)
        area, group = divmod(rest, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if luhn(digits[:-1]) != int(digits[-1]):
            return None
        body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, f"{kind}{len(digits)}", back)).zfill(len(digits) - 1)
        new = iter(body + str(luhn(body)))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{_spelled(name, key, kind, back)}@{host}"
    cut = COUNTRY.match(value)  # it stays
    cut = cut.end() if cut else 0
    digits = re.sub(r"\D", "", value[cut:])
    if kind == "abroad":
        return value[:cut] + _spelled(value[cut:], key, kind, back) if 7 <= len(digits) <= 13 else None
    # An area and an exchange start with 2 to 9.
    leads = {len(digits) - 7, len(digits) - 10} - {-3, *range(-9, -3)}
    if any(digits[k] < "2" for k in leads):
        return None
    number, size, places = 0, 1, [(2, 8) if k in leads else (0, 10) for k in range(len(digits))]
    for d, (least, n) in zip(digits, places):
        number, size = number * n + int(d) - least, size * n
    number, new = permute(number, size, key, kind, back), []
    for least, n in reversed(places):
        number, d = divmod(number, n)
        new.append(str(d + least))
    return value[:cut] + re.sub(r"\d", lambda _: new.pop(), value[cut:])


def _personal(text: str, key: bytes, back: bool) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, pseudonym) by start. Where no format's check passes, the
    search goes on at the next group of digits, since several numbers may stand
    side by side. Cards in odd groups are sought only in what is left: tried at
    every group, they would pass their one-digit check by chance."""
    found, at = [], 0
    while m := PATTERN.search(text, at):
        start = m.start()
        while m and (new := pseudonym(m.lastgroup, m[0], key, back)) is None:
            m = LATER[m.lastgroup].match(text, start)
        if m:
            found.append((start, m.end(), m.lastgroup, new))
        at = m.end() if m else GROUP.match(text, start).end()
    gaps = zip([0, *(f[1] for f in found)], [*(f[0] for f in found), len(text)])
    odd = [m for a, b in gaps if b - a > 12 for m in ODD_CARD.finditer(text, a, b)]
    found += [(m.start(), m.end(), "card", new) for m in odd if (new := pseudonym("card", m[0], key, back))]
    return sorted(found)


def replace(text: str, key: bytes, back: bool = False) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and their kinds and places in the given text.
    ``back`` finds the pseudonyms by their formats; where numbers stand side by
    side only ``restore`` is sure to find the same ones."""
    parts, at, found = [], 0, _personal(text, key, back)
    for start, end, _, new in found:
        parts += text[at:start], new
        at = end
    return "".join([*parts, text[at:]]), [{"kind": kind, "start": start, "end": end} for start, end, kind, _ in found]


def restore(text: str, found: list[dict], key: bytes) -> str:
    """The text that ``replace`` was given, from the two values it returned."""
    parts, at, shift = [], 0, 0
    for f in found:
        start, end = f["start"] + shift, f["end"] + shift
        if f["kind"] == "ip":  # the only format whose length may change
            end = IP.match(text, start).end()
        parts += text[at:start], pseudonym(f["kind"], text[start:end], key, back=True)
        at, shift = end, end - f["end"]
    return "".join([*parts, text[at:]])


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, text with pseudonyms and ``found`` (kind, start, end in
    the given text). A null text stays null. Whoever holds ``key`` (1 to 64
    bytes) can reverse them with ``restore``, so take it from a secret store."""
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        return lambda ids, texts: ((i, *((None, []) if t is None else replace(t, key))) for i, t in zip(ids, texts))

    return map_texts(docs, f"doc_id {kind}, text string, found array<struct<kind: string, start: bigint, end: bigint>>", make, id_col, text_col)


def private_documents(spark, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal data. The key comes from the
    setting ``spark.pitchside.pseudonymKey``. Without one, a random key is drawn and
    forgotten: equal values stay linked within this result, and no one can reverse them."""
    key = spark.conf.get("spark.pitchside.pseudonymKey", None)
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key.encode() if key else token_bytes(32))
