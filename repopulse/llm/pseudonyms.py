"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates are validated first and then permuted within their format by a
Feistel network: a card number stays a valid card number, a date a real date, and
equal values get equal pseudonyms in every document. Addresses of e-mail accounts
and access tokens, which have no numeric format, get keyed names of equal shape.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Country calling codes: 1 and 7 have one digit, these ranges two, all others three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
FIRST_DAY, LEFT_DAYS, RIGHT_DAYS = "1900-01-01", 17, 4297  # 17 x 4297 days reach to the end of 2099

EMAIL = r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,}"
TOKEN = r"\b(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{32,}+\b"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_DATE = r"(?<![\d./])\d{1,2}([./])\d{1,2}\1\d{4}(?![\d/])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}\b"
NATIONAL = r"(?<![\d-])(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])"
KINDS = {
    "email": EMAIL,
    "token": TOKEN,
    "iso_date": ISO_DATE,
    "day_date": DAY_DATE.replace("([./])", "(?<mark>[./])").replace(r"\1", r"\k<mark>"),
    "address": ADDRESS,
    "phone": PHONE,
    "national": NATIONAL,
    "social": SOCIAL,
    "card": CARD,
}
ANY = "|".join(KINDS.values())


def _keyed(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _permute(key: str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Permute the pairs of numbers below ``lefts`` and ``rights``: a struct of ``l`` and ``r``.

    Odd rounds add a keyed function of the right half to the left one, even rounds
    the reverse, each modulo its range, so every step can be undone.
    """

    def turn(pair: Column, i: Column) -> Column:
        def moved(half: Column, other: Column, size: Column) -> Column:
            noise = F.conv(F.substring(_keyed(key, F.lit(kind), lefts, rights, i, other), 1, 14), 16, 10).cast("bigint")
            return F.pmod(half + noise, size)

        odd = i % 2 == 1
        return F.struct(
            F.when(odd, moved(pair["l"], pair["r"], lefts)).otherwise(pair["l"]).alias("l"),
            F.when(odd, pair["r"]).otherwise(moved(pair["r"], pair["l"], rights)).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), F.lit("0")).cast("bigint")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36); different strings stay different."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, length)
    pair = _permute(key, kind, left, right, _power(half), _power(length - half))
    # transform() binds the pair once for both uses.
    joined = F.transform(
        F.array(pair),
        lambda p: F.concat(
            F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), length - half, F.lit("0"))
        ),
    )
    return joined[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn(digits: Column, doubled_last: bool) -> Column:
    """The Luhn sum; with ``doubled_last`` the last digit counts double, as before a check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))

    def add(total: Column, x: Column) -> Column:
        twice = x["d"] * 2
        double = x["i"] % 2 == (0 if doubled_last else 1)
        return total + F.when(double, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(x["d"])

    return F.aggregate(F.filter(places, lambda x: x["d"].isNotNull()), F.lit(0), add)


def _with_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one."""

    def put(done: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        out = F.concat(done["out"], F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(c))
        return F.struct(out.alias("out"), (done["next"] + F.when(is_digit, 1).otherwise(0)).alias("next"))

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, put)["out"]


def _date(key: str, value: Column, pattern: str) -> Column:
    """Another day from 1900 to 2099 in the same pattern; null when the text is no such day."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    valid = day.between(0, LEFT_DAYS * RIGHT_DAYS - 1)
    moved = _permute(
        key, "date", F.floor(day / RIGHT_DAYS), day % RIGHT_DAYS, F.lit(LEFT_DAYS), F.lit(RIGHT_DAYS)
    )
    number = F.transform(F.array(moved), lambda p: (p["l"] * RIGHT_DAYS + p["r"]).cast("int"))[0]
    return F.when(valid, F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number), pattern))


def _national(key: str, digits: Column) -> Column:
    """Other digits of a national phone number: area and exchange codes stay between 200 and 999."""
    number = F.right(digits, F.lit(10))
    area, exchange, line = (F.substring(number, *place).cast("bigint") for place in ((1, 3), (4, 3), (7, 4)))
    moved = _permute(key, "national", (area - 200) * 800 + exchange - 200, line, F.lit(640_000), F.lit(10_000))
    new = F.transform(
        F.array(moved),
        lambda p: F.concat(
            (F.floor(p["l"] / 800) + 200).cast("string"),
            (p["l"] % 800 + 200).cast("string"),
            F.lpad(p["r"].cast("string"), 4, "0"),
        ),
    )[0]
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), new)


def _international(key: str, digits: Column) -> Column:
    """Other digits of a phone number with its country code; null when it is not valid.

    The country code and the digit after it stay. Numbers of country code 1 change as
    they do in national form.
    """
    kept = F.length(F.regexp_extract(digits, COUNTRY, 0)) + 1
    rest = permute_digits(key, "phone", F.substring(digits, kept + 1, F.length(digits)))
    other = F.concat(F.substring(digits, F.lit(1), kept), rest)
    return F.when(digits.rlike(r"^1[2-9]\d{2}[2-9]\d{6}$"), _national(key, digits)).when(
        digits.rlike(r"^[1-9]\d{7,14}$"), other
    )


def _social(key: str, digits: Column) -> Column:
    """Another social security number: area 001 to 899 without 666, group from 01, serial number from 0001."""
    area, group, serial = (F.substring(digits, *place).cast("bigint") for place in ((1, 3), (4, 2), (6, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    moved = _permute(key, "social", place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999))

    def number(p: Column) -> Column:
        place = F.floor(p["l"] / 99)
        parts = ((place + F.when(place >= 665, 2).otherwise(1), 3), (p["l"] % 99 + 1, 2), (p["r"] + 1, 4))
        return F.concat(*[F.lpad(part.cast("string"), width, "0") for part, width in parts])

    return F.transform(F.array(moved), number)[0]


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one match of ``ANY``; the value itself when it is not valid."""

    def kind(name: str) -> Column:
        return value.rlike(f"^(?:{KINDS[name]})$")

    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = permute_digits(key, "card", body)
    card = F.transform(
        F.array(new_body), lambda b: F.concat(b, ((10 - _luhn(b, True) % 10) % 10).cast("string"))
    )[0]
    octets = F.transform(F.split(value, r"\."), lambda c: c.cast("int"))
    moved = _permute(
        key, "address", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536)
    )
    address = F.transform(
        F.array(moved),
        lambda p: F.concat_ws(
            ".", *[x.cast("int").cast("string") for h in ("l", "r") for x in (F.floor(p[h] / 256), p[h] % 256)]
        ),
    )[0]
    name = F.translate(F.substring(_keyed(key, F.lit("email"), F.lower(value)), 1, 12), "0123456789", "ghijkmnpqr")
    stream = F.concat(*[_keyed(key, F.lit("token"), F.lit(i), value) for i in range(4)])
    new = (
        F.when(kind("email"), F.concat(name, F.lit("@mail.example")))
        .when(kind("token"), F.substring(F.repeat(stream, 1 + F.floor(F.length(value) / 256).cast("int")), F.lit(1), F.length(value)))
        .when(kind("iso_date"), _date(key, value, "yyyy-MM-dd"))
        .when(kind("day_date") & value.contains("/"), F.coalesce(_date(key, value, "M/d/yyyy"), _date(key, value, "d/M/yyyy")))
        .when(kind("day_date"), _date(key, value, "d.M.yyyy"))
        .when(kind("address") & ~F.exists(octets, lambda o: o > 255), address)
        .when(kind("phone"), _with_format(value, _international(key, digits)))
        .when(kind("national"), _with_format(value, _national(key, digits)))
        .when(kind("social") & ~value.rlike("^(?:000|666|9)|-00-|-0000$"), _with_format(value, _social(key, digits)))
        .when(kind("card") & (_luhn(digits, False) % 10 == 0), _with_format(value, card))
    )
    return F.coalesce(new, value)


def _replace(key: str, text: Column) -> Column:
    """A struct of the new ``text`` and ``replaced``, the number of values that changed."""
    # transform() binds the matches, then their pseudonyms, once for all uses.
    matches = F.array(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    pairs = F.transform(matches, lambda found: F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(key, v).alias("new"))))

    def join(changed: Column) -> Column:
        parts = F.zip_with(F.split(text, ANY, -1), changed, lambda rest, v: F.concat(rest, F.coalesce(v["new"], F.lit(""))))
        count = F.size(F.filter(changed, lambda v: v["old"] != v["new"]))
        return F.struct(F.array_join(parts, "").alias("text"), count.alias("replaced"))

    return F.transform(pairs, join)[0]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """All documents with personal data in ``text`` replaced, and ``replaced``, how many values were.

    Replaced are e-mail addresses, phone numbers with a country code or in the
    North American national form, payment card numbers with a valid check digit,
    social security numbers, IPv4 addresses, dates from 1900 to 2099 in year-month-day
    order or with the year last, and hexadecimal access tokens of 32 digits or more.
    Valid numbers stay valid, and a phone number has one pseudonym with and without
    its country code 1. Invalid look-alikes stay. Whoever has ``key`` can link a known
    value to its pseudonym, so keep it secret. Null and empty texts stay as they are;
    other columns are kept, except an earlier ``replaced``.
    """
    new = F.when(F.col("text").rlike("[0-9@]"), _replace(key, F.col("text")))
    columns = [c for c in docs.columns if c not in ("text", "replaced")]
    changed = docs.select(*columns, "text", new.alias("replaced"))
    text = F.coalesce("replaced.text", "text").alias("text")
    kept = [text if c == "text" else F.col(c) for c in docs.columns if c != "replaced"]
    return changed.select(*kept, F.coalesce("replaced.replaced", F.lit(0)).alias("replaced"))
