"""Replacing personal data by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses and dates are
numbers within a known range. A keyed Feistel network permutes each range, so a
pseudonym has the original's format, is as valid, and is the same wherever the
value occurs; different values never share one. E-mail addresses and secrets
have no such range and get a keyed hash in their format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: A secret starts with 16 plain characters, or with a dot and a digit among them, and ends before a gap, quote or bracket.
SECRET = (r"""(?i:token|secret|password|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?"""
          r"(?:[0-9A-Za-z_+/=-]{16}|(?=[A-Za-z_+/=.-]{0,15}\d)[0-9A-Za-z_+/=.-]{16})"
          r"(?:[0-9A-Za-z_+/=.~!#$%*:?@^-]*[0-9A-Za-z_+/=-])?")
#: A password may be short, but has a digit.
PASSWORD = (r"""(?i:password|passwd|passphrase|pwd)["']?\s{0,3}[:=]\s{0,3}["']?(?=[^\s"'<>]{0,63}\d)"""
            r"""[^\s"'<>]{5,}[^\s"'<>.,;:?)\]}]""")
#: How keys and tokens begin that can be told without a name before them.
KEY_STARTS = r"(?:AKIA|ASIA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|sk-|[ps]k_live_|xox[abprs]-)"
KEY = (START + "(?:A[KS]IA[0-9A-Z]{16}" + END + rf"|(?!A[KS]IA){KEY_STARTS}(?=[A-Za-z_.-]{{0,40}}\d)[0-9A-Za-z_.-]{{19,}}[0-9A-Za-z_-])")
BEARER = r"(?<!\p{L})[Bb]earer\s{1,3}(?=[A-Za-z_+/=.~-]{0,40}\d)[0-9A-Za-z_+/=.~-]{15,}[0-9A-Za-z_+/=-]"
#: An IPv6 address of a public, private or local network, written in full or with a gap of zeros.
_HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = (r"(?<![\p{L}\p{N}:.])(?:[23][0-9A-Fa-f]{3}|[Ff][Ee][89ABab][0-9A-Fa-f]|[Ff][CDcd][0-9A-Fa-f]{2})"
             rf"(?:(?::{_HEX}){{7}}|(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}:])")
ACCOUNT = START + r"[A-Z]{2}\d{2}(?:(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?|[0-9A-Z]{11,30})" + END
SOCIAL = r"(?<![\p{L}\p{N}-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\p{N}]|-\d)"
ADDRESS = r"(?<!(?i:version|release|build|firmware)[ :]{1,2})(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])"

#: Twelve names each, by language and length.
MONTHS = (
    "January February March April May June July August September October November December "
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec "
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre").split()
MONTH = "(?iu:" + "|".join(sorted(set(MONTHS), key=lambda name: (-len(name), name))) + r")(?!\p{L})"
_Y, _M, _D = r"(?:1[89]|2[01])\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
_NUMERIC = "|".join(f"{_Y}{s}{_M}{s}{_D}|(?:{_D}{s}{_M}|{_M}{s}{_D}){s}{_Y}" for s in ("-", "/", r"\. ?"))
DATE = (START + rf"(?:(?:{_NUMERIC}|{_D}(?:st|nd|rd|th|er|\.|º)?(?: of| de)? {MONTH}\.?,?(?: del?)? {_Y}"
        rf"|(?=\p{{L}}{{3,10}}\.? \d){MONTH}\.? {_D}(?:st|nd|rd|th)?,? {_Y})(?:(?=T\d)|{END})|{_Y}년 ?{_M}월 ?{_D}일)")

#: Calling codes of countries, and how many digits follow where that is fixed.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_GAP = r"[ \xa0./()-]{0,2}"
_ABROAD = (rf"(?:(?:[17](?:{_GAP}\d){{10}}|(?:27|3[134]|4[18]|6[16]|351|380|420)(?:{_GAP}\d){{9}}|(?:4[57]|65|852)(?:{_GAP}\d){{8}}){END}"
           rf"|[1-9](?:(?! (?:{ADDRESS}|{DATE})){_GAP}\d){{7,14}}{END})")
#: With a country's code, or in its own country with an area code: (504) 555-2652 or 030 1234567.
PHONE = (rf"\+{_ABROAD}|{START}(?=00\d{{1,3}}[ .(-])00{_ABROAD}"
         rf"|(?<!\d[.-]){START}(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{{4}}(?![.-]\d)"
         rf"|0[1-9](?:[ .-]\d\d){{4}}|(?=\(?\d{{2,5}}[ )/-])\(?0[1-9](?:(?! (?:{ADDRESS}|{DATE})){_GAP}\d){{7,9}}){END}")
CARD = START + r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})" + END
PRIVATE = "|".join((SECRET, PASSWORD, BEARER, KEY, EMAIL, ADDRESS_6, ADDRESS, ACCOUNT, SOCIAL, DATE, PHONE, CARD))
#: Any text that holds private data matches this too, and it is quick to look for.
HINT = r"[@:=]|\d\D{0,3}\d\D{0,3}\d|[Bb]earer\s|" + KEY_STARTS
ROUNDS = 8
#: Dates move within spans of 28 years (10,227 days), so that ages stay plausible.
DATE_SPAN = (21, 487)


def _keyed(key: str, kind: str | Column, *parts: Column) -> Column:
    """Hex digits of a keyed hash."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)), 256)


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """Permute the numbers from 0 to left * right - 1 by a Feistel network keyed by ``key`` and ``kind``.

    A number is a pair of a left and a right part. Each round adds a keyed
    hash of one part to the other, within its range.
    """
    def turn(pair: Column, step: Column) -> Column:
        hashed = F.conv(F.substring(_keyed(key, kind, pair["m"], pair["n"], step, pair["y"]), 1, 15), 16, 10).cast("long")
        return F.struct(pair["y"].alias("x"), ((pair["x"] + hashed) % pair["m"]).alias("y"),
                        pair["n"].alias("m"), pair["m"].alias("n"))

    left, right = left.cast("long"), right.cast("long")
    start = F.struct(F.floor(value / right).cast("long").alias("x"), (value % right).alias("y"),
                     left.alias("m"), right.alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda p: p["x"] * p["n"] + p["y"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute strings of 2 to 18 digits among those of the same length."""
    n = F.length(digits)
    power = lambda k: F.pow(F.lit(10), k).cast("long")
    half = F.floor(n / 2)
    return F.lpad(permute(digits.cast("long"), power(half), power(n - half), key, kind).cast("string"), n, "0")


def luhn(digits: Column) -> Column:
    """The Luhn sum modulo 10; valid card numbers have 0."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10


def _refill(pattern: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``pattern``."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))

    def put(held: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(held["done"], F.when(is_digit, F.substring(digits, held["next"], F.lit(1))).otherwise(char)).alias("done"),
            (held["next"] + F.when(is_digit, 1).otherwise(0)).alias("next"))

    return F.aggregate(F.split(pattern, ""), start, put, lambda held: held["done"])


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[ -]", "")
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - luhn(F.concat(body, F.lit("0")))) % 10
    return F.when(luhn(digits) == 0, _refill(found, F.concat(body, check.cast("string")))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country's code and a leading 0 stay, so a number has one pseudonym with and without them."""
    prefix = F.regexp_extract(found, rf"^(?:(?:\+|00){COUNTRY}(?:[ .-]?\(0\))?|\(?0|1)", 0)
    own = F.substring(found, F.length(prefix) + 1, F.length(found))
    return F.concat(prefix, _refill(own, permute_digits(F.regexp_replace(own, r"\D", ""), key, "phone")))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permute(number, F.lit(1 << 16), F.lit(1 << 16), key, "address")
    octets = F.transform(F.array(*(F.lit(24 - 8 * i) for i in range(4))),
                         lambda shift: (F.floor(new / F.pow(F.lit(2), shift)) % 256).cast("string"))
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(octets, ".")).otherwise(found)


def _address_6(found: Column, key: str) -> Column:
    """Written in full, so that an address has one pseudonym in all its notations.

    The first group stays, as it tells the kind of network. Each part is
    permuted under the parts before it: addresses of one network stay together.
    """
    sides = F.split(F.lower(found), "::")
    groups = lambda side: F.filter(F.split(F.coalesce(F.get(sides, F.lit(side)), F.lit("")), ":"), lambda g: g != "")
    gap = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - F.size(groups(0)) - F.size(groups(1))))
    full = F.transform(F.concat(groups(0), gap, groups(1)), lambda g: F.lpad(g, 4, "0"))

    def moved(full: Column) -> Column:
        def part(first: int, size: int) -> Column:
            bits = 8 * size
            value = F.conv(F.array_join(F.slice(full, first, size), ""), 16, 10).cast("long")
            before = F.concat(F.lit("address "), F.array_join(F.slice(full, 1, first - 1), ""))
            return F.lpad(F.lower(F.hex(permute(value, F.lit(1 << bits), F.lit(1 << bits), key, before))), 4 * size, "0")

        return F.concat(full[0], part(2, 3), part(5, 2), part(7, 2))

    return F.when(F.size(full) == 8, F.regexp_replace(_let(full, moved), r"(.{4})(?=.)", "$1:")).otherwise(found)


def _remainder_97(text: Column) -> Column:
    """The remainder by 97 of the number that ``text`` makes with A as 10 to Z as 35."""
    values = F.transform(F.split(text, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda sum_, v: (sum_ * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _account(found: Column, key: str) -> Column:
    """An IBAN with new digits and the check digits that belong to them.

    Country and letters stay, as do digits before the last 18, which name the bank.
    """
    plain = F.replace(found, F.lit(" "), F.lit(""))
    own = F.substring(plain, F.lit(5), F.length(plain))
    digits = F.regexp_replace(own, r"\D", "")
    kept = F.greatest(F.lit(0), F.length(digits) - 18)
    new = F.concat(F.substring(digits, F.lit(1), kept), permute_digits(F.substring(digits, kept + 1, F.lit(18)), key, "account"))
    country = F.substring(plain, 1, 2)

    def checked(body: Column) -> Column:
        check = F.lpad((98 - _remainder_97(F.concat(body, country, F.lit("00")))).cast("string"), 2, "0")
        return _refill(found, F.concat(check, F.regexp_replace(body, r"\D", "")))

    valid = (_remainder_97(F.concat(own, F.substring(plain, 1, 4))) == 1) & (F.length(digits) > 1)
    return F.when(valid, _let(_refill(own, new), checked)).otherwise(found)


def _social(found: Column, key: str) -> Column:
    """A social security number among those that can be given out: no 000, 666 or 9 first, no zeros later."""
    area, group, serial = (F.element_at(F.split(found, "-"), i).cast("long") for i in (1, 2, 3))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(new: Column) -> Column:
        place = F.floor(new / (99 * 9999))
        return F.concat_ws("-", *(F.lpad(n.cast("string"), size, "0") for n, size in (
            (place + F.when(place >= 665, 2).otherwise(1), 3), (F.floor(new / 9999) % 99 + 1, 2), (new % 9999 + 1, 4))))

    return _let(permute(number, F.lit(898 * 99), F.lit(9999), key, "social"), written)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _date(found: Column, key: str) -> Column:
    """A date in the same notation; of two numbers before a year the first is the day, unless the second can't be a month."""
    first, names = F.lit("1600-01-01").cast("date"), F.array(*map(F.lit, MONTHS))
    month = F.regexp_extract(found, MONTH, 0)
    at = F.array_position(F.transform(names, F.lower), F.lower(month)).cast("int") - 1
    numeric = F.when(at < 0, found).otherwise(F.regexp_replace(found, MONTH, (at % 12 + 1).cast("string")))

    def written(read: Column) -> Column:
        parts, gaps, at = read["parts"], read["gaps"], read["at"]
        order = (F.when(F.length(parts[0]) == 4, F.lit("ymd"))
                 .when(found.rlike(r"^\p{L}") | ((at < 0) & (parts[1].cast("int") > 12)), "mdy").otherwise("dmy"))
        part = lambda letter: F.lpad(F.element_at(parts, F.instr(order, letter)), 2, "0")
        year = F.element_at(parts, F.instr(order, "y"))
        day = F.datediff(F.concat_ws("-", year, part("m"), part("d")).try_cast("date"), first)
        size = DATE_SPAN[0] * DATE_SPAN[1]
        moved = day - day % size + permute(day % size, F.lit(DATE_SPAN[0]), F.lit(DATE_SPAN[1]), key, "date")
        short = F.exists(parts, lambda p: F.length(p) == 1)

        def put(new: Column) -> Column:
            name = F.element_at(names, at - at % 12 + F.month(new))
            cased = F.when(F.upper(read["month"]) == read["month"], F.upper(name)).when(
                F.lower(read["month"]) == read["month"], F.lower(name)).otherwise(F.initcap(name))
            number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
            fields = F.transform(F.split(order, ""), lambda letter: F.when(letter == "y", F.year(new).cast("string")).when(
                letter == "d", number(F.day(new))).when(at < 0, number(F.month(new))).otherwise(cased))
            ending = F.when(F.day(new).isin(1, 21, 31), "st").when(F.day(new).isin(2, 22), "nd").when(
                F.day(new).isin(3, 23), "rd").otherwise("th")
            text = F.array_join(F.zip_with(gaps, fields, lambda gap, field: F.concat(gap, F.coalesce(field, F.lit("")))), "")
            return F.when(new.isNotNull(), F.regexp_replace(text, F.lit(r"(?<=\d)(?:st|nd|rd|th)"), ending))

        return _let(F.date_add(first, moved.cast("int")), put)

    read = F.struct(F.regexp_extract_all(numeric, F.lit(r"\d+"), 0).alias("parts"), F.split(numeric, r"\d+").alias("gaps"),
                    at.alias("at"), month.alias("month"))
    return F.coalesce(_let(read, written), found)


def _email(found: Column, key: str) -> Column:
    return F.concat(F.substring(_keyed(key, "email", F.lower(found)), 1, 16), F.lit("@mail.invalid"))


def _secret(found: Column, key: str) -> Column:
    bare = found.rlike(f"^{KEY_STARTS}")
    name = F.when(bare, "").otherwise(F.regexp_extract(found, r"""^(?:[Bb]earer\s+|[^:=]*[:=]\s*["']?)""", 0))
    value = F.substring(found, F.length(name) + 1, F.length(found))

    def derived(first: Column) -> Column:
        more = F.transform(F.sequence(F.lit(1), F.floor(F.length(value) / 64).cast("int") + 1),
                           lambda i: _keyed(key, F.concat(F.lit("secret "), i.cast("string")), first))
        return F.concat(first, F.array_join(more, ""))

    new = F.substring(_let(_keyed(key, "secret 0", F.lower(value)), derived), F.lit(1), F.length(value))
    return F.concat(name, F.when(F.upper(value) == value, F.upper(new)).otherwise(new))


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with a pseudonym for each piece of private data.

    That is: e-mail and IP addresses, phone, card, account (IBAN) and US social
    security numbers, dates, passwords with a digit, secrets of 16 characters
    or more behind their name, bearer tokens, and keys with a known beginning.

    The same value gets the same pseudonym in every text under one ``key``.
    Numbers that only look private (a card number or IBAN with wrong check
    digits, an IP address beyond 255, 30 February, a version number named as
    such) stay, as does all other text. So do
    phone numbers that nothing tells from other numbers: digits in one run
    without a plus sign, and numbers without an area code; and dates without a
    year of four digits or without separators. Null stays null. The key becomes part of the query plan, so keep plans and event
    logs as safe as the key.
    """
    def replaced(found: Column) -> Column:
        return (F.when(found.rlike(f"^(?:{ADDRESS_6})$"), _address_6(found, key))
                .when(found.rlike(f"[:=]|^[Bb]earer|^{KEY_STARTS}"), _secret(found, key))
                .when(found.contains("@"), _email(found, key))
                .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(found, key))
                .when(found.rlike(r"^[A-Z]{2}\d\d"), _account(found, key))
                .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(found, key))
                .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
                .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
                .otherwise(_card(found, key)))

    new = F.transform(F.regexp_extract_all(text, F.lit(PRIVATE), 0), replaced)
    between = F.split(text, PRIVATE)
    joined = F.array_join(F.zip_with(between, new, lambda kept, own: F.concat(kept, F.coalesce(own, F.lit("")))), "")
    return F.when(text.rlike(HINT) & text.rlike(PRIVATE), joined).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with private data in column text replaced, and n_chars, where there is one, brought up to date.

    Every row stays, repeated rows and rows with nulls too, as do all other columns.
    """
    done = docs.withColumn("text", pseudonymize(F.col("text"), key))
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done
