"""Pseudonyms for personal data that keep the data's format.

Card numbers, phone numbers, social security numbers, IP addresses and dates are replaced by others
of the same kind. A keyed Feistel permutation over all values of a format does this: equal values get
equal pseudonyms in every document, different values different ones, and without the key there is no
way back. Candidates are validated first, so an order number that only looks like a card number stays.
E-mail addresses have no fixed format; a keyed hash names them.

Everything is built from Spark's own column functions. The key is a secret of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = r"(?<![\p{L}\p{N}])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\p{L}\p{N}])"
PHONE = r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])"
#: A plus sign and a country code; no code begins another one.
COUNTRY = r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
#: Codes 1 and 7 have ten digits behind them. Elsewhere groups and lengths differ; amounts such as +20 000 000 don't count.
INTERNATIONAL = (
    r"(?<![\p{L}\p{N}])(?:\+[17](?:[ ()./-]{0,2}[0-9]){10}(?![\p{L}\p{N}])"
    rf"|(?!\+[17]){COUNTRY}(?=[ ()./-]{{0,2}}0?[ ()./-]{{0,2}}[1-9])(?:[ ()./-]{{0,2}}[0-9]){{7,12}}(?![./-]?[\p{{L}}\p{{N}}]))"
)
SOCIAL = r"(?<![\p{L}\p{N}-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\p{L}\p{N}-])"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = rf"(?<![\p{{L}}\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[\p{{L}}\p{{N}}])"
DATE = r"(?<![\p{L}\p{N}/.-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}([/.])[0-9]{2}\1(?:19|20)[0-9]{2})(?![\p{L}\p{N}/-])"
#: Days from 1900-01-01 to 2099-12-31 are 17 times 4297.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Feistel permutation of the pairs (left, right) with left < sizes[0] and right < sizes[1].

    Each round adds to one half a number that the key and the other half determine.
    """

    def number(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(
            i % 2 == 0, F.struct(F.pmod(a + F.pmod(number(b, i), sizes[0]), sizes[0]).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), F.pmod(b + F.pmod(number(a, i), sizes[1]), sizes[1]).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits_permuted(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, at most 36."""
    width = F.length(digits)
    front = F.ceil(width / 2).cast("int")
    back = width - front
    powers = [F.pow(F.lit(10), n).cast("long") for n in (front, back)]
    halves = permuted(F.substr(digits, F.lit(1), front), F.substr(digits, front + 1), tuple(powers), key, kind)
    return F.concat(F.lpad(halves["a"].cast("string"), front, F.lit("0")), F.lpad(halves["b"].cast("string"), back, F.lit("0")))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def add(state: Column, letter: Column) -> Column:
        is_digit = letter.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["used"] + 1, F.lit(1))).otherwise(letter)).alias("text"),
            (state["used"] + is_digit.cast("int")).alias("used"),
        )

    return F.aggregate(F.split(form, ""), start, add)["text"]


def luhn_sum(digits: Column, doubled_from_right: int) -> Column:
    """Sum of digits by the Luhn rule; every second one is doubled, from the given place from the right on."""
    places = F.reverse(F.split(digits, ""))

    def value(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        return F.when(i % 2 == doubled_from_right, F.floor(number * 2 / 10).cast("int") + number * 2 % 10).otherwise(number)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = _digits_permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(-luhn_sum(body, 0), F.lit(10))
    valid = luhn_sum(digits, 1) % 10 == 0
    return F.when(valid, _refilled(found, F.concat(body, check.cast("string")))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the ten digits after it change."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    code = F.length(digits) - 10
    return _refilled(found, F.concat(F.substr(digits, F.lit(1), code), _digits_permuted(F.substr(digits, code + 1), key, "phone")))


def _international(found: Column, key: str) -> Column:
    """The country code stays; all digits after it change."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    code = F.length(F.regexp_extract(found, f"^{COUNTRY}", 0)) - 1
    return _refilled(found, F.concat(F.substr(digits, F.lit(1), code), _digits_permuted(F.substr(digits, code + 1), key, "phone")))


def _social(found: Column, key: str) -> Column:
    return _refilled(found, _digits_permuted(F.regexp_replace(found, "-", ""), key, "social"))


def _address(found: Column, key: str) -> Column:
    part = F.transform(F.split(found, "[.]"), lambda x: x.cast("long"))
    size = F.lit(1 << 16)
    halves = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (size, size), key, "address")
    octets = [F.floor(halves[half] / 256) if high else halves[half] % 256 for half in "ab" for high in (True, False)]
    return F.concat_ws(".", *[octet.cast("string") for octet in octets])


def _date(found: Column, key: str) -> Column:
    """Dates that no calendar has stay. Of day and month in 03/04/2020 the day comes first, in 12/31/1999 it can't."""
    year_first = found.like("____-%")
    parts = F.split(found, "[-/.]")
    iso = F.when(year_first, found).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0]))
    usual = F.try_to_date(iso, "yyyy-MM-dd")
    month_first = F.when(~year_first, F.try_to_date(F.concat_ws("-", parts[2], parts[0], parts[1]), "yyyy-MM-dd"))
    day = F.coalesce(usual, month_first)
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    halves = permuted(F.floor(number / DAYS[1]), number % DAYS[1], tuple(F.lit(d) for d in DAYS), key, "date")
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), (halves["a"] * DAYS[1] + halves["b"]).cast("int"))
    form = F.when(year_first, F.date_format(other, "yyyyMMdd")).when(usual.isNull(), F.date_format(other, "MMddyyyy"))
    digits = form.otherwise(F.date_format(other, "ddMMyyyy"))
    return F.when(day.isNull(), found).otherwise(_refilled(found, digits))


def _email(found: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@example.invalid"))


#: Formats in the order in which they are tried.
FORMATS = (
    (EMAIL, _email),
    (CARD, _card),
    (SOCIAL, _social),
    (INTERNATIONAL, _international),
    (PHONE, _phone),
    (ADDRESS, _address),
    (DATE, _date),
)
ANY = "|".join(f"(?:{pattern})" for pattern, _ in FORMATS)


def pseudonym(found: Column, key: str) -> Column:
    """Replacement for one piece of personal data; a value that fails validation comes back unchanged."""
    choice = None
    for pattern, replace in FORMATS:
        is_kind = found.rlike(f"^(?:{pattern})$")
        choice = F.when(is_kind, replace(found, key)) if choice is None else choice.when(is_kind, replace(found, key))
    return choice.otherwise(found)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "replaced") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of replaced values in ``count_col``.

    Every row stays, repeated ones too. NULL stays NULL, with nothing replaced, and a text without
    personal data stays as it is. A column of ``docs`` named ``count_col`` is replaced.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))
    with_values = docs.withColumn("__changed", F.when(text.rlike(ANY), changed))
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, F.col("__changed"), lambda gap, value: F.concat(gap, F.coalesce(value["new"], F.lit(""))))
    replaced = F.size(F.filter("__changed", lambda value: value["old"] != value["new"]))
    return with_values.withColumns(
        {
            text_col: F.when(F.col("__changed").isNull(), text).otherwise(F.array_join(pieces, "")),
            count_col: F.when(F.col("__changed").isNull(), 0).otherwise(replaced),
        }
    ).drop("__changed")
