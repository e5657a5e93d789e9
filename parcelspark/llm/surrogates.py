"""Personal data and secrets replaced by keyed surrogates of the same type and format.

A surrogate comes from a keyed one-to-one map over all values of one format: digits stay digits,
vowels vowels, capitals capitals, in the same script. So no table of replacements is needed: equal
values get equal surrogates in every document, different values different ones, and no value
stays itself. Where a surrogate falls outside its class (a card number that gains or loses its check
digit, a made-up name that is a listed one), the map is applied again, which keeps it one-to-one.
A person is recognised by a title; the parts of the name are then replaced all over the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import extend_arrow

_TITLES_MALE = "Mr|Herr|Monsieur|Señor|Sr"
_TITLES_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra"
_TITLES = f"{_TITLES_MALE}|{_TITLES_FEMALE}|Dr|Prof"
_NAME = r"[^\W\d_a-zß-öø-ÿ][^\W\d_]+(?:[-'’][^\W\d_]+)?"
#: Types and how they are recognised; an earlier type wins where two begin at the same place.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))\s{0,4}[=:]\s{0,4}[\"']?(?P<secret_value>[A-Za-z0-9_+/-]{12,})",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"\b(?:(?:{_TITLES})\b\.?) (?P<person_value>{_NAME}(?: {_NAME}){{0,2}})",
}
_FIND = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()))
_HEX = re.compile("[0-9a-fA-F]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?:[-'’][^\W\d_]+)?(?!\w)")
#: A text without any of these holds none of the types.
_HINT = re.compile(rf"@|\d[\d .()-]{{6}}|(?i:token|secret|passw|key)|\b(?:{_TITLES})\b")

#: Given names by gender, for surrogates of listed names.
MALE = "James John Robert Michael William David Richard Thomas Charles Daniel Matthew Paul Mark George Pierre Jean Hans Peter Carlos Juan".split()
FEMALE = "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Sarah Karen Nancy Lisa Anna Emma Laura Marie Claire Ursula Petra Carmen Lucia".split()
#: Letters that stand in for each other, by script. Others change within their own part of Unicode.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãéèêëíìîïóòôöõúùûü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_CLASS = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
#: Unicode keeps the letters of a script together; so many neighbours stand in for each other.
_BLOCK = 128


@lru_cache(maxsize=100_000)
def _class(c: str) -> tuple[str, int] | None:
    """The characters that may replace `c`, in small letters, and its place among them; None if it stays."""
    small = c.lower()
    if small in _CLASS:
        return _CLASS[small]
    if c.isdecimal():
        return "".join(chr(ord(c) - int(c) + i) for i in range(10)), int(c)
    start = ord(c) // _BLOCK * _BLOCK if len(small) > 1 else ord(small) // _BLOCK * _BLOCK
    near = [x for x in map(chr, range(start, start + _BLOCK)) if x.isalpha() and x.lower() == x == x.upper().lower() and x not in _CLASS]
    return ("".join(near), near.index(small)) if small in near else None


def _half(value: int, size: int, key: bytes) -> int:
    data = value.to_bytes(size // 8 + 1, "big")
    return int.from_bytes(hashlib.shake_128(key + data).digest(size // 8 + 1), "big") & ((1 << size) - 1)


def _shuffled(value: int, count: int, key: bytes, back: bool = False) -> int:
    """Keyed one-to-one map of the numbers below `count` onto themselves: a Feistel cipher, repeated until below `count`."""
    size = max(1, ((count - 1).bit_length() + 1) // 2)
    while True:
        left, right = value >> size, value & ((1 << size) - 1)
        for turn in range(7, -1, -1) if back else range(8):
            if back:
                left, right = right ^ _half(left, size, key + bytes([turn])), left
            else:
                left, right = right, left ^ _half(right, size, key + bytes([turn]))
        value = left << size | right
        if value < count:
            return value


def permute(value: int, count: int, key: bytes) -> int:
    """Keyed one-to-one map that leaves no number below `count` in place, if there are two."""
    return _shuffled((_shuffled(value, count, key) + 1) % count, count, key, back=True)


def disguise(text: str, key: bytes, fits: Callable[[str], bool] = lambda _: True) -> str:
    """Another string of the same format: letters and digits change within their alphabet, capitals and other characters stay.

    Capitals don't matter for what a string becomes. If given, `fits` must hold for `text`, and holds for the result.
    """
    places = [_class(c) for c in text]
    layout = key + ",".join(f"{p[0][0]}{len(p[0])}" if p else f"={c}" for p, c in zip(places, text, strict=True)).encode()
    value, count = 0, 1
    for p in places:
        if p:
            value, count = value * len(p[0]) + p[1], count * len(p[0])
    while True:
        value = rest = permute(value, count, layout)
        out = []
        for p, c in zip(reversed(places), reversed(text), strict=True):
            if p:
                rest, i = divmod(rest, len(p[0]))
                c = p[0][i].upper() if c.isupper() else p[0][i]
            out.append(c)
        found = "".join(reversed(out))
        if fits(found):
            return found


def _digits(text: str, change: Callable[[str], str]) -> str:
    """`text` with its digits changed together, so that spaces and signs between them don't matter."""
    new = iter(change("".join(c for c in text if c.isdigit())))
    return "".join(next(new) if c.isdigit() else c for c in text)


def has_check_digit(digits: str) -> bool:
    """Whether the last digit is right by the Luhn rule of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether the check digits of an account number are right: it leaves 1 when divided by 97, letters read as 10 to 35."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """What replaces `value`, a match of type `kind`."""
    own = key + kind.encode()
    if kind == "email":
        return disguise(value, own) + ".example"
    if kind == "ip":
        number = int.from_bytes(bytes(int(x) for x in value.split(".")), "big")
        return ".".join(map(str, permute(number, 1 << 32, own).to_bytes(4, "big")))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        return country + _digits(value[len(country) :], lambda d: disguise(d, own))
    if kind == "iban":
        return value[:2] + disguise(value[2:], own, lambda x: is_iban(value[:2] + x))
    if kind == "card":
        return _digits(value, lambda d: disguise(d, own, lambda x: has_check_digit(x) == has_check_digit(d)))
    if kind == "social":
        return _digits(value, lambda d: disguise(d, own))
    if kind == "person":
        return _LETTERS.sub(lambda m: _name(m[0], own), value)
    if _HEX.fullmatch(value):
        new = f"{permute(int(value, 16), 16 ** len(value), own):0{len(value)}x}"
        return new.upper() if value.isupper() else new
    return disguise(value, own, lambda x: not _HEX.fullmatch(x))


def _name(word: str, key: bytes) -> str:
    for names in (MALE, FEMALE):
        if word.capitalize() in names:
            new = names[permute(names.index(word.capitalize()), len(names), key)]
            return new.upper() if word.isupper() else new
    return disguise(word, key, lambda x: x.capitalize() not in MALE and x.capitalize() not in FEMALE)


def _name_parts(name: str) -> set[str]:
    """Upper-case words of a name, and the parts of double ones; a single letter, as in Miller's, is no part."""
    return {w.upper() for w in [*name.split(), *_LETTERS.findall(name)] if len(w) > 1}


def replace_private(text: str | None, key: bytes) -> tuple[str | None, int]:
    """`text` with surrogates, and how many values were replaced.

    Names found by a title are also replaced where they stand without one, before or after, unless in small letters.
    """
    if not text or not _HINT.search(text):
        return text, 0
    found, names, count = [], set(), 0
    for match in _FIND.finditer(text):
        kind = next(k for k in PATTERNS if match[k] is not None)
        if kind == "iban" and not is_iban(match[0]):
            continue
        a, b = match.span(f"{kind}_value" if f"{kind}_value" in match.re.groupindex else kind)
        found.append((match.start(), match.end(), text[match.start() : a] + surrogate(kind, text[a:b], key) + text[b : match.end()]))
        if kind == "person":
            names |= _name_parts(text[a:b])

    def mention(match: re.Match[str]) -> str:
        nonlocal count
        word = match[0]
        if word.upper() in names and not word[0].islower():
            count += 1
            return surrogate("person", word, key)
        return _LETTERS.sub(mention, word) if not word.isalpha() else word

    out, at = [], 0
    for start, end, new in [*found, (len(text), len(text), "")]:
        out += [_WORD.sub(mention, text[at:start]) if names else text[at:start], new]
        at = end
    return "".join(out), len(found) + count


def _changed(docs: DataFrame, key: bytes) -> DataFrame:
    """`_row`, a row of `docs`, with its `clean` text and the number of replacements as `n`."""
    def change(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [replace_private(t, key) for t in batch.column("text").to_pylist()]
        return [pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.lit(0).alias("_")).alias("_row"), "text")
    return extend_arrow(rows, "clean string, n long", change)


def _columns(names: list[str]) -> list[Column]:
    return [(F.col("clean") if c == "text" else F.col("_row").getField(c)).alias(c) for c in names]


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns of `docs` (text), personal data in `text` replaced, with the number of replacements as `n_private`.

    The same `key` gives the same surrogates in every run; without it they cannot be undone. Texts
    without personal data, null and empty ones stay as they are. A column n_private is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "n_private"]
    return _changed(docs, key).select(*_columns(names), F.col("n").alias("n_private"))


def replace_in_text(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` as `with_surrogates` gives them, with exactly their own columns."""
    return _changed(docs, key).select(*_columns(docs.columns))
