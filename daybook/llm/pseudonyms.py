"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass their check (Luhn for payment cards, octets up to
255, dates of the calendar, IBANs and social security numbers) are permuted within their format by a keyed Feistel
network: a card number becomes another valid card number in the same layout, a
date another date. A permutation never maps two values to one, and equal values
get equal pseudonyms in all documents, so records stay linked without a shared
table. E-mail addresses, access keys and secrets have no such format and get keyed hashes.
What fails its check is ordinary text and stays.

Defined results: a null text stays null. Texts without personal data stay as
they are, white space included. Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
#: A name that holds a key word, up to its value. "tokenizer" is none, nor is "total_tokens" before a plain number.
COUNTED = r"[\w-]++[\"']?\s{0,3}[:=]\s{0,3}[\"']?[\d.,_]++(?=[\s\"'&)\]};]|$)"
SECRET_NAME = rf"(?i:\bbearer\s{{1,3}}|(?:token(?!i[sz]|{COUNTED})|secret|password|passwd|api[_-]?key)[\w-]*+[\"']?\s{{0,3}}[:=]\s{{0,3}})"
#: A value in quotes goes up to the closing one; any other up to white space, a quote, closing punctuation or the next URL parameter.
QUOTED = "|".join(rf"{q}(?=(?:[^{q}\\\n\d]|\\\D)*+\\?\d)(?:[^{q}\\\n]|\\.){{8,}}+(?={q})" for q in "\"'")
UNQUOTED = r"[\"']?(?=[^\s\"']*\d)(?:[^\s\"'&,;)\]}>]|&(?![\w.%-]+=)|[,;)\]}>]++(?![\s\"']|$)){8,}+"
#: Directly after "password=" and the like a value needs no digit.
ASSIGNED = r"(?i:(?:secret|password|passwd|api[_-]?key)[\w-]*+=)[\"']?[^\s\"'&,;)\]}>]{8,}+"
SECRET = f"{SECRET_NAME}(?:{QUOTED}|{UNQUOTED})|{ASSIGNED}"
ACCESS_KEY = r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/.-]?\d)"
#: Social security numbers: area 001 to 899 but for 666, group 01 to 99, serial 0001 to 9999.
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\w+])(?:\+[1-9](?=(?:[ .-]?\d){7,14}(?![ .-]?\d))\d{0,2}(?:[ .-]?\d{2,12}){1,5}(?!\d)|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))"
CARD = r"(?<![\d.])(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})|\d{13,19})(?!\d)"
#: The card pattern comes first in the alternation, so that its group is number 1.
FOUND = "|".join([CARD, EMAIL, SECRET, ACCESS_KEY, IBAN, DATE, IPV4, SOCIAL, PHONE])


def feistel(value: Column, left_size: Column, right_size: Column, kind: str, key: str) -> Column:
    """Permute 0 .. left_size * right_size - 1 by ``key``; each kind of value has its own permutation."""

    def noise(half: Column, i: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), left_size, right_size, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    halves = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.floor(value / right_size).alias("l"), (value % right_size).alias("r")),
        lambda a, i: F.when(
            i % 2 == 0, F.struct(((a["l"] + noise(a["r"], i, left_size)) % left_size).alias("l"), a["r"].alias("r"))
        ).otherwise(F.struct(a["l"].alias("l"), ((a["r"] + noise(a["l"], i, right_size)) % right_size).alias("r"))),
    )
    return halves["l"] * right_size + halves["r"]


def permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """A number of up to 18 digits mapped to one of the same length, leading zeros included."""
    half = F.floor(F.length(digits) / 2)
    left, right = (F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long") for n in (half, F.length(digits) - half))
    return F.lpad(feistel(digits.cast("long"), left, right, kind, key).cast("string"), F.length(digits), "0")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number: every second digit from the right counts double, less 9 where over 9."""

    def worth(d: Column, i: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x)


def in_layout(digits: Column, layout: Column) -> Column:
    """Put digits in the places that the digits of ``layout`` have, keeping all else."""
    place = lambda i: F.length(F.regexp_replace(F.substring(layout, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(
        F.transform(F.split(layout, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), ""
    )


def card_pseudonym(found: Column, key: str) -> Column:
    """Another number with a valid check digit; a number that fails the check is no card and stays."""
    digits = F.regexp_replace(found, r"\D", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
    whole = F.transform(F.array(body), lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, in_layout(whole[0], found)).otherwise(found)


def account_pseudonym(found: Column, key: str) -> Column:
    """Another IBAN of the same country with valid check digits; what fails the check stays."""

    def remainder(text: Column) -> Column:
        """Text read as a number modulo 97, where A is 10 and Z is 35."""
        values = F.transform(F.split(text, ""), lambda c: F.conv(c, 36, 10).cast("int"))
        return F.aggregate(values, F.lit(0), lambda a, v: F.when(v > 9, a * 100 + v).otherwise(a * 10 + v) % 97)

    whole = F.replace(found, F.lit(" "), F.lit(""))
    country, body = F.substring(whole, 1, 2), F.substring(whole, F.lit(5), F.length(whole))
    digits = F.regexp_replace(body, r"\D", "")
    fixed = F.greatest(F.length(digits) - 18, F.lit(0))
    other = F.concat(F.substring(digits, F.lit(1), fixed), permuted_digits(F.substring(digits, fixed + 1, F.length(digits)), "iban", key))
    checked = F.transform(F.array(other), lambda d: F.concat(F.lpad((98 - remainder(F.concat(in_layout(d, body), country, F.lit("00")))).cast("string"), 2, "0"), d))
    valid = (remainder(F.concat(body, F.substring(whole, 1, 4))) == 1) & (digits != "")
    return F.when(valid, in_layout(checked[0], found)).otherwise(found)


def social_pseudonym(found: Column, key: str) -> Column:
    """Another valid social security number."""
    area, group, serial = (F.substring(found, i, n).cast("long") for i, n in ((1, 3), (5, 2), (8, 4)))
    index = (area - 1 - (area > 666).cast("long")) * (99 * 9999) + (group - 1) * 9999 + serial - 1
    other = F.array(feistel(index, F.lit(898).cast("long"), F.lit(99 * 9999).cast("long"), "social", key))

    def written(v: Column) -> Column:
        place = F.floor(v / (99 * 9999)) + 1
        parts = ((place + (place >= 666).cast("long"), 3), (F.floor(v / 9999) % 99 + 1, 2), (v % 9999 + 1, 4))
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in parts])

    return F.transform(other, written)[0]


def address_pseudonym(found: Column, key: str) -> Column:
    """Another IPv4 address."""
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    half = F.lit(65536).cast("long")
    other = F.array(feistel(value, half, half, "ipv4", key))
    text = F.transform(other, lambda v: F.concat_ws(".", *[F.shiftright(v, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]))
    return F.when(F.forall(octets, lambda x: x < 256), text[0]).otherwise(found)


def date_pseudonym(found: Column, key: str) -> Column:
    """Another date between 1900-01-01 and 2079-06-06, which are 65,536 days; other dates stay."""
    result = found
    half = F.lit(256).cast("long")
    for pattern, shape in (("MM/dd/yyyy", r"/"), ("dd/MM/yyyy", r"/"), ("yyyy-MM-dd", r"^\d{4}-"), ("dd.MM.yyyy", r"\.")):
        days = F.datediff(F.to_date(F.try_to_timestamp(found, F.lit(pattern))), F.lit("1900-01-01").cast("date")).cast("long")
        other = F.date_add(F.lit("1900-01-01").cast("date"), feistel(days, half, half, "date", key).cast("int"))
        result = F.when(found.rlike(shape) & days.between(0, 65535), F.date_format(other, pattern)).otherwise(result)
    return result


def pseudonym(found: Column, key: str) -> Column:
    """What stands in for one match of FOUND."""
    hashed = lambda part, kind: F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), part), 256)
    label = F.regexp_extract(found, f"^{SECRET_NAME}[\"']?", 0)
    secret = F.substring(found, F.length(label) + 1, F.length(found))
    digits = F.regexp_replace(found, r"\D", "")
    return (
        F.when(label != "", F.concat(label, F.substring(hashed(secret, "secret"), F.lit(1), F.least(F.length(secret), F.lit(64)))))
        .when(found.contains("@"), F.concat(F.lit("user-"), F.substring(hashed(F.lower(found), "email"), 1, 16), F.lit("@example.invalid")))
        .when(found.rlike(f"^{ACCESS_KEY}$"), F.concat(F.substring(found, 1, 4), F.upper(F.substring(hashed(found, "access key"), 1, 16))))
        .when(found.rlike(f"^{IBAN}$"), account_pseudonym(found, key))
        .when(found.rlike(f"^{SOCIAL}$"), social_pseudonym(found, key))
        .when(found.rlike(f"^(?:{DATE})$"), date_pseudonym(found, key))
        .when(found.rlike(f"^(?:{IPV4})$"), address_pseudonym(found, key))
        .when(found.rlike(f"^(?:{CARD})$"), card_pseudonym(found, key))
        .otherwise(in_layout(permuted_digits(digits, "phone", key), found))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``. All columns stay; ``key`` is the secret that fixes the pseudonyms."""
    pieces = F.split("text", FOUND, -1)
    others = F.transform(F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)), lambda x: pseudonym(x, key))
    whole = F.array_join(F.zip_with(pieces, others, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Every match holds one of these; looking for one is far cheaper than looking for a match.
    return docs.withColumn(
        "text", F.when(F.col("text").rlike("[0-9@=]|AKIA|ASIA") & F.col("text").rlike(FOUND), whole).otherwise(F.col("text"))
    )
