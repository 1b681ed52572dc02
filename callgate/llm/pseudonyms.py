"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value that passes its format's validation is replaced by another valid value
of the same format: a keyed Feistel network permutes the format's whole domain.
Being a permutation, it keeps distinct values distinct, and equal values get equal
pseudonyms in every document without any shared table, so records stay linked.
Texts are rewritten where they are read.

Formats: payment cards and other long numbers (a Luhn check digit is kept valid),
IBANs (check digits recomputed), phone numbers (ten-digit ones, and others with a
country code or a leading 0), US social security numbers, IPv4 addresses, e-mail
addresses (before the @) and dates from 1900 to 2099 in ISO, day.month.year and
month/day/year form (the same day gets the same pseudonym in each form).

Rules: NULL texts stay NULL. What fails validation is left as it is. The key is a
secret: whoever has it can undo the pseudonyms.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import packed, read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
RESULT = "struct<text string, n_replaced int>"

IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "GI IL IQ OM SO TL",
    24: "AD AE CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_LENGTHS = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
# Country calling codes but 1, whose numbers have ten digits: none begins another one.
CALLING = r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"

PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}))"
    r"|(?<![\w.])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<iso>\d{4}-\d\d?-\d\d?)(?:(?![\w-])|(?=T\d))"
    r"|(?P<dotted>\d\d?\.\d\d?\.\d{4})(?!\w)"
    r"|(?P<slashed>\d\d?/\d\d?/\d{4})(?![\w/])"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|(?:\+|00)1(?:[ .-]?\(?\d\)?){10}|\(?[2-9]\d\d\)? [2-9]\d\d[ -]\d{4}(?! ?\d))(?![\w-])"
    rf"|(?P<abroad>(?:\+{CALLING}|00{CALLING}(?=[ .(-]))(?: ?\(0\))?(?:[ ./-]?\(?\d\)?){{6,12}})(?!\w)"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30})(?!\w)"
    r"|(?P<local>\(?0[1-9]\d{0,3}(?:\) ?|[ /-])\d{3,8}(?:[ -]\d{2,5}){0,3}|0[1-9](?:[ .]\d\d){4})(?![\w-])"
    r"|(?P<number>\d(?:[ -]?\d){12,18})(?![\w]))"
)
ABROAD = re.compile(rf"(?:\+|00)({CALLING})(?: ?\(0\))?")


class Permutation:
    """Keyed permutations of 0 .. size-1, one for each purpose."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, purpose: str) -> int:
        """A balanced Feistel network over the next even number of bits; values
        that leave the domain go round again until they are back inside."""
        if size < 2:
            return value
        half = (max(2, (size - 1).bit_length()) + 1) // 2
        mask, length = (1 << half) - 1, (half + 7) // 8
        tweak = f"{purpose}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                message = tweak + bytes([turn]) + right.to_bytes(length, "big")
                digest = hashlib.blake2b(message, key=self.key, digest_size=min(64, length + 8)).digest()
                left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
            value = left << half | right
            if value < size:
                return value

    def characters(self, text: str, purpose: str) -> str:
        """Permute the digits, capitals and small letters of a text, each within
        its own kind; all other characters stay."""
        value, size, kinds = 0, 1, []
        for c in text:
            first, count = ("0", 10) if "0" <= c <= "9" else ("A", 26) if "A" <= c <= "Z" else ("a", 26) if "a" <= c <= "z" else (c, 1)
            kinds.append((ord(first), count))
            value, size = value * count + ord(c) - ord(first), size * count
        value, out = self(value, size, purpose), []
        for first, count in reversed(kinds):
            value, digit = divmod(value, count)
            out.append(chr(first + digit))
        return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` plus it pass the Luhn test."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(payload))))
    return str(-total % 10)


def iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _in_shape(digits: str, shape: str) -> str:
    """``digits`` with the separators of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def pseudonym(kind: str, value: str, permute: Permutation) -> str | None:
    """The pseudonym of a value, or None if it is not valid for its format."""
    if kind == "email":
        return permute.characters(value, kind)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind).to_bytes(4, "big")))
    if kind in ("iso", "dotted", "slashed"):
        order = {"iso": (0, 1, 2), "dotted": (2, 1, 0), "slashed": (2, 0, 1)}[kind]
        parts = re.split(r"\D", value)
        try:
            day = date(*(int(parts[i]) for i in order)).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
        width = min(map(len, parts))  # of days and months: 1 where they have no leading 0
        return {"iso": "{0}-{1:0{3}}-{2:0{3}}", "dotted": "{2:0{3}}.{1:0{3}}.{0}", "slashed": "{1:0{3}}/{2:0{3}}/{0}"}[kind].format(new.year, new.month, new.day, width)
    bare = "".join(c for c in value if c.isalnum())
    if kind == "ssn":
        if bare[:3] in ("000", "666") or bare[0] == "9" or bare[3:5] == "00" or bare[5:] == "0000":
            return None
        areas = [a for a in range(1, 900) if a != 666]
        place = (areas.index(int(bare[:3])) * 99 + int(bare[3:5]) - 1) * 9999 + int(bare[5:]) - 1
        rest, serial = divmod(permute(place, len(areas) * 99 * 9999, kind), 9999)
        area, group = divmod(rest, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"
    if kind == "iban":
        if len(bare) != IBAN_LENGTHS.get(bare[:2], len(bare)) or iban_rest(bare[4:] + bare[:4]) != 1:
            return None
        account = permute.characters(bare[4:], "iban" + bare[:2])
        return _in_shape(f"{bare[:2]}{98 - iban_rest(account + bare[:2] + '00'):02}{account}", value)
    if kind == "phone":  # the country code stays, so that the region does
        return _in_shape(bare[:-10] + permute.characters(bare[-10:], kind), value)
    if kind in ("abroad", "local"):
        if len(bare) < 9:
            return None
        code = ABROAD.match(value) if kind == "abroad" else None
        kept = code.end() if code else value.index("0") + 1
        digits, purpose = "".join(c for c in value[kept:] if c.isdigit()), f"phone{code[1] if code else ''}:"
        # These have no fixed length, and a number may follow. Later digits depend on
        # earlier ones but not the other way round, so the phone number stays linked.
        new = permute.characters(digits[:6], purpose)
        new += "".join(str(permute(int(digit), 10, purpose + digits[:i])) for i, digit in enumerate(digits) if i >= 6)
        return value[:kept] + _in_shape(new, value[kept:])
    if luhn_digit(bare[:-1]) == bare[-1]:
        payload = permute.characters(bare[:-1], "card")
        return _in_shape(payload + luhn_digit(payload), value)
    # The Luhn test fails: another valid check digit never appears.
    payload = permute.characters(bare[:-1], "number")
    offset = (int(bare[-1]) - int(luhn_digit(bare[:-1]))) % 10
    return _in_shape(payload + str((int(luhn_digit(payload)) + offset) % 10), value)


def own_part(kind: str, value: str) -> str:
    """A found card number or IBAN without the words and numbers that follow it: the
    shortest run of whole groups that is valid, so what follows has no influence."""
    for group in re.finditer(r"[A-Z0-9]+", value):
        part = value[: group.end()]
        bare = "".join(c for c in part if c.isalnum())
        if kind == "iban" and len(bare) >= 15 and len(bare) == IBAN_LENGTHS.get(bare[:2], len(bare)) and iban_rest(bare[4:] + bare[:4]) == 1:
            return part
        # Thirteen digits without a separator are a number of their own, valid or not.
        if kind == "number" and len(bare) >= 13 and (part == bare or luhn_digit(bare[:-1]) == bare[-1]):
            return part
    return value


def pseudonymized(text: str, permute: Permutation) -> tuple[str, int]:
    """The whole text with its personal values replaced, and their number."""
    done, at, count = [], 0, 0
    while match := PATTERN.search(text, at):
        kind, value = match.lastgroup, match[0]
        if kind in ("iban", "number"):
            value = own_part(kind, value)
        new = pseudonym(kind, value, permute)
        if new is None and kind == "iban":
            value = value[:4]  # other values may follow what only looks like an IBAN
        done += [text[at : match.start()], value if new is None else new]
        at = match.start() + len(value)
        count += new is not None
    return "".join([*done, text[at:]]), count


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """(row, result): each row of ``docs`` whole, with its text rewritten under
    ``key`` and the number of values replaced."""

    def rewrite(texts: pa.Array) -> pa.Array:
        permute = Permutation(key)
        done = [(None, 0) if text is None else pseudonymized(text, permute) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())], ["text", "n_replaced"])

    return docs.select(packed(docs).alias("row"), F.arrow_udf(rewrite, RESULT)(docs["text"].cast("string")).alias("result"))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """``documents`` with pseudonyms: doc_id, text, n_replaced. The key is that of
    the session's ``callgate.pseudonym.key`` setting unless it is given."""
    key = key or spark.conf.get("callgate.pseudonym.key", "callgate")
    found = with_pseudonyms(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key.encode())
    return found.select("row.doc_id", "result.text", "result.n_replaced")
