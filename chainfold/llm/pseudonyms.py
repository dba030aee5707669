"""Personal data replaced by pseudonyms of the same format, equal for equal values.

A value is read as a number below the count of all values of its format. A keyed Feistel network
permutes those numbers, walking on until the result is valid in that format; so two documents that hold
the same card, address or date hold the same pseudonym, and the key holder can reverse it.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.texts import map_rows, read_table, text_results

KEY_SETTING = "chainfold.pseudonym.key"
ROUNDS = 8
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_CLASSES = ("0123456789", "abcdef", "ABCDEF")
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """Keyed permutation of the valid numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = shake_256(key + bytes([turn]) + right.to_bytes(width, "big")).digest(width)
            left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        value = left << half | right
        if value < size and valid(value):
            return value


def permute_characters(text: str, key: bytes, classes: tuple[str, ...] = CLASSES, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permute the digits and letters of ``text`` within their classes; other characters stay."""
    kinds = [next((k for k in classes if c in k), "") for c in text]

    def write(number: int) -> str:
        out = list(text)
        for at in range(len(text) - 1, -1, -1):
            if kinds[at]:
                number, digit = divmod(number, len(kinds[at]))
                out[at] = kinds[at][digit]
        return "".join(out)

    value, size = 0, 1
    for c, kind in zip(text, kinds, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    layout = "".join(kind[0] if kind else c for c, kind in zip(text, kinds, strict=True))
    return write(permute(value, size, key + layout.encode(), lambda v: valid(write(v))))


def luhn_digit(digits: str) -> str:
    """Check digit that follows ``digits`` on a payment card."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    fresh = permute_characters(digits[:-1], key)
    filled = iter(fresh + luhn_digit(fresh))
    return "".join(next(filled) if c.isdigit() else c for c in text)


def _date(text: str, key: bytes) -> str | None:
    """Dates with the year last are read day first or, where no such day exists, month first.

    A month-first date becomes one that can only be read month first, so it can be told from the others.
    """
    parts = [int(x) for x in re.split("[-/.]", text)]
    iso = text[:4].isdigit()
    month_first = not iso and parts[1] > 12
    year, month, day = parts if iso else (parts[2], *parts[:2]) if month_first else reversed(parts)
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    fresh = date.fromordinal(FIRST_DAY + permute(number, DAYS, key, lambda n: not month_first or date.fromordinal(FIRST_DAY + n).day > 12))
    return fresh.strftime("%Y-%m-%d" if iso else f"%m{text[2]}%d{text[2]}%Y" if month_first else f"%d{text[2]}%m{text[2]}%Y")


def _address(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(octets), "big"), 2**32, key).to_bytes(4, "big")))


def _social_number(text: str, key: bytes) -> str | None:
    def valid(number: str) -> bool:
        return number[:3] not in ("000", "666") and number[0] != "9" and number[4:6] != "00" and number[7:] != "0000"

    return permute_characters(text, key, valid=valid) if valid(text) else None


def _email(text: str, key: bytes) -> str:
    """The name changes; the domain, which many people share, stays."""
    name, _, domain = text.rpartition("@")
    return f"{permute_characters(name, key)}@{domain}"


def _assigned(text: str, key: bytes) -> str:
    """A named secret: the name and its sign stay, the value changes."""
    name = re.match(NAMED, text)[0]
    return name + permute_characters(text[len(name) :], key)


def _account(text: str, key: bytes) -> str | None:
    """International bank account number with valid check digits, alone or before other groups of ``text``."""

    def check(country: str, body: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02}"

    groups = text.split(" ")
    for size in range(len(groups), 0, -1):
        number = "".join(groups[:size])
        if len(number) >= 15 and check(number[:2], number[4:]) == number[2:4]:
            body = permute_characters(number[4:], key)
            filled = iter(number[:2] + check(number[:2], body) + body)
            return " ".join("".join(next(filled) for _ in group) for group in groups[:size])
    return None


#: Start of an assignment to a name under which secrets are kept.
NAMED = r"(?i:password|passwd|secret|token|api_?key|access_?key) ?[=:] ?[\"']?"

#: Words that a telephone number follows.
CALLED = r"(?<![A-Za-z])(?i:call|phone|telephone|tel|mobile|fax)[.:]{0,2} ?"


def _called(text: str, key: bytes) -> str:
    """A telephone number after the word that announces it, which stays."""
    word = re.match(CALLED, text)[0]
    return word + permute_characters(text[len(word) :], key)


#: Kinds of personal data in the order in which they are tried: pattern and pseudonym.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "named_secret": (NAMED + r"(?=[A-Za-z_+/-]*[0-9])[0-9A-Za-z_+/-]{8,}", _assigned),
    "access_key": (r"(?<![0-9A-Za-z])A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])", lambda text, key: text[:4] + permute_characters(text[4:], key)),
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", lambda text, key: permute_characters(text, key, HEX_CLASSES)),
    "account": (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?![0-9A-Za-z])", _account),
    "card": (r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])", _card),
    "date": (r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])", _date),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _address),
    "social_number": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social_number),
    "phone": (
        # North American numbers have ten digits after +1, others 8 to 15 digits in all, grouped in any way.
        r"(?<![0-9+])\+1(?:[ \u00a0.()/-]{0,3}[0-9]){10}(?![0-9])|(?<![0-9+])\+(?:[ \u00a0.()/-]{0,3}[0-9]){8,15}(?![0-9])"
        # Without a sign, ten digits that are valid there, or an area code and groups of three and four.
        r"|(?<![0-9A-Za-z_])(?<![0-9][.,])[2-9][0-9]{2}[2-9][0-9]{6}(?![0-9A-Za-z_]|[.,][0-9])"
        r"|(?<![0-9+.,/-])(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.,-][0-9])",
        permute_characters,
    ),
    # Shorter numbers could be anything, so they count only after a word that announces them.
    "local_phone": (CALLED + r"(?:[0-9][ ./-]?){5,14}[0-9](?![0-9])", _called),
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
HINT = re.compile("[0-9@]")


def _replace_values(line: str, key: bytes) -> tuple[str, int]:
    parts, count, copied, at = [], 0, 0, 0
    while match := ANY.search(line, at):
        kind, at = match.lastgroup, match.end()
        fresh = KINDS[kind][1](match[0], key + kind.encode())
        if kind == "account":
            # Groups after the account, or after what only began like one, may hold other values.
            at = match.start() + len(fresh or match[0].split(" ")[0])
        if fresh is not None:
            parts += line[copied : match.start()], fresh
            copied, count = at, count + 1
    return "".join(parts) + line[copied:], count


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with its personal data replaced, and the number of replacements."""
    if not text or not HINT.search(text):
        return text, 0
    # No value spans lines, so those without a hint need no closer look.
    found = [_replace_values(line, key) if HINT.search(line) else (line, 0) for line in text.split("\n")]
    return "\n".join(line for line, _ in found), sum(count for _, count in found)


def pseudonymise_texts(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text and n_replaced of every document.

    Emails, hexadecimal secrets, bank accounts, payment cards, dates, IP addresses, social security and
    phone numbers that are valid in their format are replaced; all else stays as it is, as do null and
    empty texts. Repeated rows get the same result; columns other than doc_id and text are ignored.
    """
    secret = key.encode()
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_replaced", pa.int64())])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        found = [pseudonymise(text, secret) for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "text": [text for text, _ in found], "n_replaced": [count for _, count in found]}

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, schema)


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """The documents with all their columns and the personal data in ``text`` replaced."""
    secret = key.encode()

    def rows(texts: list[str | None]) -> dict[str, list]:
        return {"text": [pseudonymise(text, secret)[0] for text in texts]}

    found = text_results(documents.sparkSession, rows, pa.schema([("text", pa.string())]))
    return documents.withColumn("text", found["text"])


def session_key(spark: SparkSession) -> str:
    """Key from the session's settings. Without one, a random key is set for the session, so pseudonyms can't be
    reversed and stay linked within it; set your own to link those of several sessions."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced under the session's key."""
    return pseudonymise_texts(read_table(spark, data_dir, "documents"), session_key(spark))
