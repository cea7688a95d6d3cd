"""Replace personal data in texts by format-preserving pseudonyms.

A keyed Feistel network permutes the values of each format among themselves, so a
card number becomes another valid card number and a date another date.  The same
value gets the same pseudonym in every document, which keeps records linked, and
different values never meet.  Only who holds the key can reverse it.

Covered: e-mail addresses, telephone numbers of the North American form (with any area
code where a country code or brackets mark them), payment cards (Luhn check), bank
accounts (IBAN check), US social security numbers, IPv4 addresses, calendar dates, and
credentials (AWS access keys, ``password=`` and ``token =`` values).  Numbers that fail
their check are not personal data and stay.

Everything is built from column expressions, evaluated by Spark itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
#: Days in 28 years, after which weekdays and leap years repeat; dates move within such a span.
DATE_SPAN = (21, 487)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Characters of an IBAN by country; they tell where one that is printed in groups ends.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN_GROUPS = "|".join(
    rf"(?:{countries})\d{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" [A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in _IBAN_LENGTHS.items())
_CARD_GROUPS = r"\d{4}(?: \d{4}){3}"
#: In any case, and with any prefix that belongs to the name, as in ``DB_PASSWORD=`` or ``--api.token=``.
_SECRET_NAME = r"[A-Za-z0-9_.%+-]*(?i:password|passwd|token|secret|api_key) ?[=:] ?"
#: A part of a domain.  Possessive repeats keep Java from nesting a call for each part or hyphen.
_LABEL = r"-*+[A-Za-z0-9]++(?:-++[A-Za-z0-9]++)*+"
#: What each kind looks like; a full match tells the kind of a found value.
PATTERNS = {
    "email": rf"[A-Za-z0-9_.%+-]++@{_LABEL}(?:\.{_LABEL})++",
    "secret": rf"AKIA[A-Z0-9]{{16}}|{_SECRET_NAME}\"?[A-Za-z0-9_/+-]{{8,}}+\"?",
    "iban": r"[A-Z]{2}\d{2}[A-Z0-9]{11,30}|" + _IBAN_GROUPS,
    "card": rf"\d{{13,19}}|{_CARD_GROUPS}|" r"\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-]?)[2-9]\d{2}[ .-]?\d{4}"
    r"|(?:\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)|(?:1[ .-]?)?\(\d{3}\) ?|1[ .-]\d{3}[ .-])\d{3}[ .-]?\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "date": r"\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}",
}
#: A value starts and ends where a word or a longer number does.
ANY = r"(?<![A-Za-z0-9_.%+-])(?:" + "|".join(PATTERNS.values()) + r")(?![A-Za-z0-9_]|[.-]\d)"
#: Texts without any of these hold nothing to replace.
HINT = "[0-9@:=]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute_index(index: Column, rows: int, columns: int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers 0 .. rows * columns - 1."""

    def moved(value: Column, by: Column, side: str, turn: Column, size: int) -> Column:
        pad = F.conv(F.substring(_digest(key, F.lit(kind + side), turn, by), 1, 15), 16, 10).cast("bigint")
        return F.pmod(value + F.pmod(pad, F.lit(size)), F.lit(size))

    def step(state: Column, turn: Column) -> Column:
        return _let(moved(state["row"], state["column"], "row", turn, rows), lambda row: F.struct(
            row.alias("row"), moved(state["column"], row, "column", turn, columns).alias("column")))

    start = F.struct(F.floor(index / columns).cast("bigint").alias("row"), F.pmod(index, F.lit(columns)).cast("bigint").alias("column"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["row"] * columns + s["column"])


def permute_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the texts of one shape: digits stay digits, letters keep their case."""

    def shifted(part: Column, pad: Column) -> Column:
        def letter(i: Column) -> Column:
            by = F.conv(pad.substr(F.pmod(i - 1, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            turn = lambda code, first, size: F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
            return _let(F.ascii(part.substr(i, F.lit(1))), lambda code: (
                F.when(code.between(48, 57), turn(code, 48, 10)).when(code.between(97, 122), turn(code, 97, 26))
                .when(code.between(65, 90), turn(code, 65, 26)).otherwise(part.substr(i, F.lit(1)))))

        return F.when(F.length(part) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), letter), "")).otherwise("")

    def step(state: Column, turn: Column) -> Column:  # the halves change places, so that each is moved by the other
        return _let(_digest(key, F.lit(kind), turn, state["right"]), lambda pad: F.struct(
            state["right"].alias("left"), shifted(state["left"], pad).alias("right")))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("left"), text.substr(half + 1, F.length(text)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, step, lambda s: F.concat(s["left"], s["right"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, one after the other, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(state: Column, one: Column) -> Column:
        digit = one.between("0", "9")
        return F.struct(F.concat(state["text"], F.when(digit, digits.substr(state["next"], F.lit(1))).otherwise(one)).alias("text"),
                        (state["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(shape, ""), start, step, lambda s: s["text"])


def _luhn_sum(digits: Column) -> Column:
    """Sum of the Luhn check; a valid number has a multiple of 10."""

    def add(total: Column, place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _mod97(account: Column) -> Column:
    """The account number as digits (A = 10 .. Z = 35), modulo 97."""

    def add(rest: Column, one: Column) -> Column:
        return F.when(one.between("0", "9"), (rest * 10 + F.ascii(one) - 48) % 97).otherwise((rest * 100 + F.ascii(one) - 55) % 97)

    return F.aggregate(F.filter(F.split(account, ""), lambda c: c != ""), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """The first digit (the brand) stays, and the last is the new check digit."""

    def moved(digits: Column) -> Column:
        inner = permute_text(digits.substr(F.lit(2), F.length(digits) - 2), key, "card")
        return _let(F.concat(digits.substr(1, 1), inner, F.lit("0")), lambda body: F.concat(
            body.substr(F.lit(1), F.length(body) - 1), F.pmod(-_luhn_sum(body), F.lit(10)).cast("string")))

    return _let(_digits(value), lambda digits: F.when(
        _luhn_sum(digits) % 10 == 0, _let(moved(digits), lambda number: _refill(value, number))).otherwise(value))


def _iban(value: Column, key: str) -> Column:
    """The country and the grouping stay, and the check digits are those of the new account."""

    def moved(number: Column) -> Column:
        country, account = number.substr(1, 2), number.substr(F.lit(5), F.length(number))
        check = lambda moved: F.lpad((98 - _mod97(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
        return F.when(_mod97(F.concat(account, number.substr(1, 4))) == 1, _let(
            permute_text(account, key, "iban"), lambda moved: F.concat(country, check(moved), moved)))

    grouped = lambda number: F.when(value.contains(" "), F.regexp_replace(number, "(.{4})(?=.)", "$1 ")).otherwise(number)
    card = value.substr(6, 19)  # groups that are no account can still be a card after a short code
    other = F.when(card.rlike(f"^{_CARD_GROUPS}$"), F.concat(value.substr(1, 5), _card(card, key), value.substr(F.lit(25), F.length(value))))
    return F.coalesce(_let(_let(F.replace(value, F.lit(" "), F.lit("")), moved), grouped), other, value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays.

    Numbers whose area and exchange codes both run from 200 to 999 change places among
    themselves, and so do all others, so that a number of the plan becomes another one.
    """
    pad = lambda number, width: F.lpad(number.cast("string"), width, "0")
    codes_of = lambda area, exchange, line: F.concat(pad(area, 3), pad(exchange, 3), pad(line, 4))

    def planned(area: Column, exchange: Column, line: Column) -> Column:
        index = ((area - 200) * 800 + exchange - 200) * 10_000 + line
        return _let(permute_index(index, 80_000, 80_000, key, "phone"), lambda moved: _let(F.floor(moved / 10_000), lambda codes: codes_of(
            F.floor(codes / 800) + 200, codes % 800 + 200, moved % 10_000)))

    def other(area: Column, exchange: Column, line: Column) -> Column:  # areas below 200 have 1000 exchanges, the rest 200
        index = F.when(area < 200, area * 1_000 + exchange).otherwise(200_000 + (area - 200) * 200 + exchange) * 10_000 + line
        return _let(permute_index(index, 60_000, 60_000, key, "other phone"), lambda moved: _let(F.floor(moved / 10_000), lambda codes: F.when(
            codes < 200_000, codes_of(F.floor(codes / 1_000), codes % 1_000, moved % 10_000)).otherwise(
            codes_of(F.floor((codes - 200_000) / 200) + 200, codes % 200, moved % 10_000))))

    def moved(number: Column) -> Column:
        parts = [number.substr(start, length).cast("bigint") for start, length in ((1, 3), (4, 3), (7, 4))]
        return F.when((parts[0] >= 200) & (parts[1] >= 200), planned(*parts)).otherwise(other(*parts))

    country = F.when(F.length(_digits(value)) > 10, "1").otherwise("")
    return _let(F.concat(country, _let(F.substring(_digits(value), -10, 10), moved)), lambda number: _refill(value, number))


def _ssn(value: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01, serials from 0001."""
    part = lambda start, length: value.substr(start, length).cast("bigint")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9_999 + serial - 1
    pad = lambda number, width: F.lpad(number.cast("string"), width, "0")

    def number(moved: Column) -> Column:
        place = F.floor(moved / (99 * 9_999))
        return F.concat_ws("-", pad(place + F.when(place > 664, 2).otherwise(1), 3), pad(F.floor(moved / 9_999) % 99 + 1, 2), pad(moved % 9_999 + 1, 4))

    return F.when(valid, _let(permute_index(index, 898, 99 * 9_999, key, "ssn"), number)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    index = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda total, octet: total * 256 + octet.cast("bigint"))
    return _let(permute_index(index, 65_536, 65_536, key, "ip"), lambda moved: F.concat_ws(
        ".", *[(F.floor(moved / 256**place) % 256).cast("string") for place in (3, 2, 1, 0)]))


def _date(value: Column, key: str) -> Column:
    """Slashed dates read month first, or day first where only that makes a date."""
    span = DATE_SPAN[0] * DATE_SPAN[1]

    def moved(day: Column) -> Column:
        first = F.floor(day / span) * span
        return F.date_from_unix_date((first + permute_index(day - first, *DATE_SPAN, key, "date")).cast("int"))

    forms = ("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy", "d/M/yyyy")
    found = F.coalesce(*[F.when(F.try_to_date(value, form).isNotNull(), form) for form in forms])
    day = F.coalesce(*[F.try_to_date(value, form) for form in forms])
    return F.coalesce(_let(F.unix_date(day).cast("bigint"), lambda number: F.call_function("date_format", moved(number), found)), value)


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, f"^(?:{_SECRET_NAME}|AKIA)", 0)
    return F.concat(name, permute_text(value.substr(F.length(name) + 1, F.length(value)), key, "secret"))


def _email(value: Column, key: str) -> Column:
    """The mailbox changes; the domain, which many people share, stays."""
    mailbox = F.substring_index(value, "@", 1)
    return F.concat(permute_text(mailbox, key, "email"), value.substr(F.length(mailbox) + 1, F.length(value)))


_PSEUDONYM = {"email": _email, "secret": _secret, "iban": _iban, "card": _card, "phone": _phone, "ssn": _ssn, "ip": _ip, "date": _date}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check is returned as it is."""
    chosen = F.when(F.lit(False), value)
    for kind, pattern in PATTERNS.items():
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), _PSEUDONYM[kind](value, key))
    return chosen.otherwise(value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced, and ``n_replaced``.

    A null text stays null and an empty one empty, both with 0 replaced.  Other
    columns stay; one named ``n_replaced`` is replaced.  Rows don't depend on each
    other, so repeated rows stay equal and an empty table gives an empty table.
    """
    text = F.col(f"`{column}`")
    names = [c for c in docs.columns if c.lower() != "n_replaced"]
    inner = [F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(names)]
    body = F.col(f"_in{names.index(column)}")
    found = docs.select(*inner, F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("_found"))
    changed = found.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key)))
    rejoined = F.array_join(F.zip_with(F.split(body, ANY, -1), "_new", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    replaced = F.size(F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda differs: differs))
    text_out = F.when(F.size("_found") > 0, rejoined).otherwise(body)
    return changed.select(*[(text_out if c == column else F.col(f"_in{i}")).alias(c) for i, c in enumerate(names)],
                          F.when(F.size("_found") > 0, replaced).otherwise(0).alias("n_replaced"))
