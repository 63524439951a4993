"""Format-preserving pseudonyms for personal data and secrets in texts.

A valid value is a number within its format: one of all card numbers of its
length, of all dates, of all addresses.  A keyed Feistel network permutes those
numbers, so a pseudonym has the same form and passes the same checks, equal
values stay equal in every document, and the holder of the key can go back.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX = DIGITS + "abcdef"

#: The usual groupings of card numbers; other numbers may stand right before or after them.
CARD = (
    r"\d{13,19}|\d{8}[ -]\d{8}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?:(?P=gap)\d{3}(?!\w))?"
    r"|\d{6}(?P=gap)\d{4,5}|\d{4}(?P=gap)\d{5}|\d{3}(?P=gap)\d{3}(?P=gap)\d{3})"
)
#: An international phone number in any grouping, up to an address, a date or a card behind it.
PHONE = r"\+\d++(?!\w)(?:(?:[.-]| (?!(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d|\d\d[./]\d\d[./]\d{4}|\d{4}[ -]\d{4}[ -]\d{4}))?(?:\(\d++\)|\(?\d++(?!\w)\)?))*+"
#: The country code, and a zero in brackets that is not dialled from abroad.
COUNTRY_CODE = re.compile(r"\+(?:\d{1,3}(?!\d)|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?|")
#: Most digits after the country code, where it is not 10.
PHONE_DIGITS = {"+31": 9, "+32": 9, "+33": 9, "+34": 9, "+41": 9, "+45": 8, "+47": 8, "+48": 9, "+61": 9, "+65": 8} | dict.fromkeys(("+39", "+49", "+54", "+55", "+86"), 11) | dict.fromkeys(("+43", "+62", "+358"), 12)
#: Numbers that stand alone: an address, a date, a phone number, a social security number, an account, a card.
NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d(?=[Tt]\d\d)|(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\w))"
    rf"|(?P<phone>{PHONE}|\(\d{{3}}\) ?\d{{3}}-\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}})(?!\w)"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?!\w)"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    rf"|(?P<card>{CARD})(?!\w)"
    r")"
)
USUAL_CARD = re.compile(rf"(?<![\w.])(?P<card>{CARD})(?!\w)")
#: Any other grouping counts as a whole only, since parts of number lists pass the card check by chance.
LOOSE_CARD = re.compile(r"(?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
EMAIL = re.compile(r"(?<![\w.%+-])(?P<email>[\w.%+-]+)(?=@[\w-]+(?:\.[\w-]+)+)")
#: What follows the name of a secret, and cloud access keys, which have a fixed beginning.
SECRET = re.compile(
    r"""(?i:(?:token|secret|password|passwd|api[_-]?key)["']?\s*[=:]\s*["']?)(?P<secret>[\w+/-]{8,})|(?<!\w)AKIA(?P<access>[A-Z0-9]{16})(?!\w)"""
)


def beginnings(kind: str, text: str) -> list[str]:
    """What of a match may be the value, likeliest first: other numbers or words can follow it."""
    if kind == "card" and re.fullmatch(r"\d{4}(\D\d{4}){3}\D\d{3}", text):
        return [text[:19], text]
    if kind == "phone" and text[0] == "+":
        code = COUNTRY_CODE.match(text).group()
        most = PHONE_DIGITS.get(re.match(r"\+\d+", code).group(), 10)
        ends = [(m.end(), len(re.sub(r"\D", "", text[len(code) : m.end()]))) for m in re.finditer(r"\d(?!\d)", text) if m.end() > len(code)]
        usual = re.match(r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}(?!\w)", text)
        end = max([k for k, n in ends if n <= most] + [usual.end() if usual else 0] + [k for k, n in ends[:1] if n <= 13])
        return [text[:end]] if len(re.sub(r"\D", "", text[:end])) >= 9 else []
    if kind == "iban":
        parts = [text[: m.start()] for m in re.finditer(r" |$", text)]
        return [x for x in parts if len(x.replace(" ", "")) == IBAN_LENGTHS.get(x[:2]) and x != text] + [text]
    return [text]


def is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return card_digit(digits[:-1]) == int(digits[-1])


def card_digit(text: str) -> int:
    """The last digit that makes the number pass the card check."""
    doubled = "0246813579"
    digits = re.sub(r"\D", "", text)
    return -sum(int(doubled[int(d)] if k % 2 == 0 else d) for k, d in enumerate(reversed(digits))) % 10


def holds_other_card(text: str) -> bool:
    """Whether a part of the card number would be taken for a card before the whole."""
    starts = [m.start() for m in re.finditer(r"(?<!\d)\d", text)]
    found = [m["card"] for k in starts if (m := USUAL_CARD.match(text, k))]
    return any(is_card(x) for value in found for x in beginnings("card", value) if x != text)


class Pseudonyms:
    """Replaces values under one key; ``backwards`` restores them."""

    def __init__(self, key: str, backwards: bool = False) -> None:
        self.key = blake2b(key.encode()).digest()
        self.backwards = backwards

    def permuted(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``; a permutation for each size and kind."""
        a = math.isqrt(size - 1) + 1
        b = -(-size // a)
        width = (size.bit_length() + 7) // 8 + 8
        turns = range(ROUNDS)[::-1] if self.backwards else range(ROUNDS)

        def noise(turn: int, half: int) -> int:
            said = b"%d %d %d %s" % (turn, half, size, kind.encode())
            parts = [blake2b(said + b" %d" % k, key=self.key[:32]).digest() for k in range(-(-width // 64))]
            return int.from_bytes(b"".join(parts)[:width], "little")

        while True:
            high, low = divmod(value, b)
            for turn in turns:
                sign = -1 if self.backwards else 1
                if turn % 2:
                    low = (low + sign * noise(turn, high)) % b
                else:
                    high = (high + sign * noise(turn, low)) % a
            value = high * b + low
            if value < size:
                return value

    def characters(self, text: str, kind: str) -> str:
        """Each ASCII letter and digit becomes another of its class; the rest stays."""
        classes = (HEX,) if kind == "secret" and not text.strip(HEX) else (DIGITS, LOWER, UPPER)
        sets = [next((s for s in classes if c in s), None) for c in text]
        value, size = 0, 1
        for c, s in zip(text, sets, strict=True):
            if s:
                value, size = value * len(s) + s.index(c), size * len(s)
        if size == 1:
            return text
        value, out = self.permuted(value, size, kind), []
        for c, s in zip(reversed(text), reversed(sets), strict=True):
            if s:
                value, k = divmod(value, len(s))
                c = s[k]
            out.append(c)
        return "".join(reversed(out))

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permuted(int.from_bytes(bytes(parts)), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4)))

    def date(self, text: str) -> str | None:
        form = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[re.search(r"\D", text).group()]
        try:
            day = dt.datetime.strptime(text, form).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = dt.date.fromordinal(FIRST_DAY + self.permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
        return new.strftime(form)

    def phone(self, text: str) -> str | None:
        """The country code stays."""
        kept = COUNTRY_CODE.match(text).group()
        return kept + self.characters(text[len(kept) :], "phone")

    def ssn(self, text: str) -> str | None:
        valid = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
        if not valid.fullmatch(text):
            return None
        while not valid.fullmatch(text := self.characters(text, "ssn")):
            pass
        return text

    def iban(self, text: str) -> str | None:
        """Country and form stay, and the check digits are right again."""
        def remainder(x: str) -> int:
            x = x.replace(" ", "")
            return int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97

        if remainder(text) != 1:
            return None
        account = self.characters(text[4:], "iban")
        return f"{text[:2]}{98 - remainder(text[:2] + '00' + account):02d}{account}"

    def card(self, text: str) -> str | None:
        """The new number passes the card check too, and no part of it is found before the whole."""
        if not is_card(text) or holds_other_card(text):
            return None
        while True:
            body = self.characters(text[:-1], "card")
            text = body + str(card_digit(body))
            if not holds_other_card(text):
                return text

    def numbers(self, text: str, form: re.Pattern) -> tuple[list[str], int]:
        """The text in pieces, every second one a pseudonym; the search goes on behind the first group of what fails its check."""
        pieces, done, at = [], 0, 0
        while match := form.search(text, at):
            kind = next(k for k, v in match.groupdict().items() if v is not None and k != "gap")
            for value in beginnings(kind, match[kind]):
                if (pseudonym := getattr(self, kind)(value)) is not None:
                    pieces += [text[done : match.start()], pseudonym]
                    done = at = match.start() + len(value)
                    break
            else:
                at = match.end() if form is LOOSE_CARD else re.compile(r"\W*\w+").match(text, match.start()).end()
        return [*pieces, text[done:]], len(pieces) // 2

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values they replace."""
        found = 0

        def new(match: re.Match) -> str:
            nonlocal found
            kind = match.lastgroup
            value = match[kind]
            make: Callable[[str], str | None] = getattr(self, kind, None) or (lambda x: self.characters(x, kind))
            pseudonym = make(value)
            found += pseudonym is not None
            return match.group() if pseudonym is None else match.group()[: match.start(kind) - match.start()] + pseudonym

        if "@" in text:
            text = EMAIL.sub(new, text)
        if "=" in text or ":" in text or "AKIA" in text:
            text = SECRET.sub(new, text)
        pieces, more = self.numbers(text, NUMBERS)
        found += more
        for k in range(0, len(pieces), 2):
            if len(pieces[k]) > 12:
                rest, more = self.numbers(pieces[k], LOOSE_CARD)
                pieces[k], found = "".join(rest), found + more
        return "".join(pieces), found


def secret_key(spark: SparkSession) -> str:
    """The setting ``stocklake.pseudonyms.key``, or else a new random key.

    With a random key nobody can restore the values, and pseudonyms of different runs
    don't match; set a key of your own if they have to.
    """
    return spark.conf.get("stocklake.pseudonyms.key", None) or secrets.token_hex(32)


def pseudonymise(text: Column | str, key: str, backwards: bool = False) -> Column:
    """A struct (text string, n_replaced int) for each whole text; a null text stays null.

    Replaced are valid card numbers, IBANs, social security numbers, phone
    numbers, IPv4 addresses, dates from 1900 to 2099, names of mail addresses, cloud
    access keys and secrets that follow a word such as ``token =``.  Numbers that fail
    their check are left as they are.  A card number in an unusual grouping is
    found only if no other digits adjoin it.
    """

    @F.arrow_udf("text string, n_replaced int")
    def replaced(texts: pa.Array) -> pa.Array:
        names = Pseudonyms(key, backwards)
        rows = [(None, 0) if t is None else names.replace(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["text", "n_replaced"]
        )

    return replaced(text)
