"""Format-preserving pseudonyms for personal numbers and dates.

Card, account, social security and phone numbers, network addresses and dates are found by
their format, checked, and replaced by another value of the same format. Only digits are
permuted; they go back between the separators they had, so a number gets the same digits
however it is written. The replacement is a keyed Feistel
permutation of all values of that format, so equal values get equal pseudonyms in every
document, different values stay different, and nothing has to be stored to keep them so.
Mail addresses have no fixed set of values; their names become digits of a keyed hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, unused_name

ROUNDS = 6
#: Dates from this day on, DATE_HALF * DATE_HALF of them, are permuted among themselves.
FIRST_DATE = "1900-01-01"
DATE_HALF = 270

# Repeated groups without an upper bound are possessive: others need a stack as deep as the text is long.
START, END = r"(?<!\d)(?<!\d[./-])", r"(?!\d|[./-]\d)"
#: Where several fit at one place, the first one counts.
PATTERNS = {
    "mail": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]+@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)++",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)(?![\p{L}\d])",
    "account": r"(?<!\p{L})(?i:account|acct)\.?(?i: ?(?:number|no|nr)\b\.?)?(?: ?[:#=] ?| )\d(?:[ -]?\d){5,16}" + END,
    "card": r"(?<![\p{L}\d])(?:\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}(?:\k<gap>\d{3})?|\d{6}\k<gap>\d{4,5}))(?![\p{L}\d])",
    "social": START + r"\d{3}(?<dash>[ -])\d{2}\k<dash>\d{4}" + END,
    "phone": r"(?<![\p{L}\d+])(?<!\d[./-])(?:(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}|\(?0\d{1,4}\)?[ /-]\d{3,4}[ -]?\d{3,5})(?![\p{L}\d]|[./-]\d)",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "date": START + r"(?:\d{4}(?<ymd>[./-])\d{1,2}\k<ymd>\d{1,2}|\d{1,2}(?<dmy>[./-])\d{1,2}\k<dmy>\d{4})" + END,
}
#: What stays of a phone number: its country code, or the zero before an area code.
PHONE_PREFIX = r"^(?:\+(?:[17]|2[1-69]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[0578]\d|9[679]\d|\d\d)|\(?0)"


def feistel(value: Column, left_size: int | Column, right_size: int | Column, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``left_size * right_size``.

    Both halves take turns at having a keyed hash of the other added. Each turn can be
    undone, so no two values meet.
    """
    start = F.struct(
        F.floor((value - F.pmod(value, F.lit(right_size))) / F.lit(right_size)).cast("long").alias("left"),
        F.pmod(value, F.lit(right_size)).cast("long").alias("right"),
    )

    def turn(halves: Column, number: Column) -> Column:
        left = F.pmod(halves["left"] + F.pmod(F.xxhash64(F.lit(key), number, halves["right"]), F.lit(left_size)), F.lit(left_size))
        right = F.pmod(halves["right"] + F.pmod(F.xxhash64(F.lit(key), -number, left), F.lit(right_size)), F.lit(right_size))
        return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return done["left"] * F.lit(right_size) + done["right"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted(digits: Column, count: Column, key: str) -> Column:
    """The digits with the last ``count`` of them, 18 at most, permuted."""
    half = F.floor(count / 2)
    sizes = [F.pow(F.lit(10), size).cast("long") for size in (half, count - half)]
    new = feistel(F.right(digits, count).cast("long"), *sizes, key).cast("string")
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - count), F.lpad(new, count, F.lit("0")))


def _put_back(digits: Column, text: Column) -> Column:
    """``text`` with its digits replaced in turn by the given ones."""
    single = F.concat(F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(text, r"\d", -1), single, lambda a, b: F.concat(a, b)), "")


def _luhn_remainder(digits: Column) -> Column:
    """The Luhn sum of a number modulo 10; 0 for a valid card number."""
    return F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
        lambda done, digit: F.struct(
            (done["sum"] + F.when(digit == "", 0).otherwise(
                digit.cast("int") * done["times"] - F.when(digit.cast("int") * done["times"] > 9, 9).otherwise(0)
            )).alias("sum"),
            F.when(digit == "", done["times"]).otherwise(3 - done["times"]).alias("times"),
        ),
        lambda done: done["sum"] % 10,
    )


def card_pseudonym(card: Column, key: str) -> Column:
    """Permutes all digits but the first ones beyond twelve and the last, which keeps the number valid.

    Only numbers whose check digit fits are cards. Three more digits after a card may be its security code.
    """
    def changed(card: Column) -> Column:
        digits = _digits(card)
        front = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), F.lit(12), key)
        last = F.pmod(-_luhn_remainder(F.concat(front, F.lit("0"))), F.lit(10))
        return _put_back(F.concat(front, last.cast("string")), card)

    code = F.regexp_extract(card, r"[ -]\d{3}$", 0)
    shorter = F.substring(card, F.lit(1), F.length(card) - F.length(code))
    return F.when(_luhn_remainder(_digits(card)) == 0, changed(card)).when(
        _luhn_remainder(_digits(shorter)) == 0, F.concat(changed(shorter), code)
    )


def _iban_remainder(iban: Column) -> Column:
    """The number modulo 97, with its first four characters last and letters as 10 to 35; 1 if it is valid."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    places = F.transform(
        F.regexp_extract_all(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), F.lit("."), F.lit(0)),
        lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1,
    )
    return F.aggregate(places, F.lit(0), lambda done, x: (done * F.when(x > 9, 100).otherwise(10) + x) % 97)


def iban_pseudonym(iban: Column, key: str) -> Column:
    """Permutes the last digits of the account, 18 at most, and sets the check digits anew."""
    digits = _digits(iban)
    account = _permuted(digits, F.least(F.length(digits) - 2, F.lit(18)), key)
    unchecked = _put_back(F.concat(F.lit("00"), F.substring(account, F.lit(3), F.length(account))), iban)
    check = F.lpad((98 - _iban_remainder(unchecked)).cast("string"), 2, "0")
    new = F.concat(F.substring(iban, 1, 2), check, F.substring(unchecked, F.lit(5), F.length(iban)))
    return F.when(_iban_remainder(iban) == 1, new)


def account_pseudonym(account: Column, key: str) -> Column:
    """Permutes the digits of a number that is called an account."""
    digits = _digits(account)
    return _put_back(_permuted(digits, F.length(digits), key), account)


def social_pseudonym(social: Column, key: str) -> Column:
    """Permutes the nine digits of a social security number; none has a part of zeros only."""
    new = _put_back(_permuted(_digits(social), F.lit(9), key), social)
    return F.when(~social.rlike(r"^000|\D00\D|0000$"), new)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Permutes the last ten digits, or those after the country code if they are fewer."""
    digits = _digits(phone)
    own = F.length(digits) - F.length(_digits(F.regexp_extract(phone, PHONE_PREFIX, 0)))
    return _put_back(_permuted(digits, F.least(own, F.lit(10)), key), phone)


def address_pseudonym(address: Column, key: str) -> Column:
    """Permutes the four bytes of a network address; a number above 255 is no address."""
    parts = F.transform(F.split(address, r"\."), lambda part: part.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda done, part: done * 256 + part)
    new = feistel(value, 1 << 16, 1 << 16, key)
    octets = [F.pmod(F.shiftright(new, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda part: part <= 255), F.concat_ws(".", *octets))


def date_pseudonym(date: Column, key: str) -> Column:
    """Permutes the days of two centuries; impossible and distant dates stay as they are.

    The day is taken to stand before the month unless that gives no date.
    """
    first, plain = F.to_date(F.lit(FIRST_DATE)), F.translate(date, "/.", "--")

    def new(layout: str) -> Column:
        days = F.datediff(F.try_to_date(plain, layout.replace("MM", "M").replace("dd", "d")), first)
        changed = F.date_add(first, feistel(days.cast("long"), DATE_HALF, DATE_HALF, key).cast("int"))
        return F.when(days.between(0, DATE_HALF**2 - 1), F.date_format(changed, layout))

    found = F.when(date.rlike(r"^\d{4}"), new("yyyy-MM-dd")).otherwise(F.coalesce(new("dd-MM-yyyy"), new("MM-dd-yyyy")))
    return F.replace(found, F.lit("-"), F.regexp_extract(date, r"\D", 0))


def mail_pseudonym(mail: Column, key: str) -> Column:
    """Replaces name and host by a keyed hash; the ending stays."""
    name = F.lpad(F.pmod(F.xxhash64(F.lit(key), F.lower(mail)), F.lit(10**15)).cast("string"), 15, "0")
    return F.concat(F.lit("user"), name, F.lit("@mail."), F.substring_index(mail, ".", -1))


#: Each gives null for a value that only looks like one of its kind.
PSEUDONYMS = {
    "mail": mail_pseudonym, "iban": iban_pseudonym, "account": account_pseudonym, "card": card_pseudonym,
    "social": social_pseudonym, "phone": phone_pseudonym, "address": address_pseudonym, "date": date_pseudonym,
}


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of a value of any kind, or null if it is none after all."""
    kinds = F
    for kind, pattern in PATTERNS.items():
        kinds = kinds.when(match.rlike(f"^(?:{pattern})$"), PSEUDONYMS[kind](match, f"{key}:{kind}"))
    return kinds


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replaces personal values in ``text`` and adds ``n_replaced``, the number replaced.

    Equal values get equal pseudonyms under one key, also in repeated rows. Null texts stay
    null with 0 replaced; all other text is left as it was. Other columns stay, except a
    former ``n_replaced``; an empty table gives no rows.
    """
    pattern = "|".join(PATTERNS.values())
    matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda match: F.struct(match.alias("old"), pseudonym(match, key).alias("new"))
    )
    column = unused_name(docs, "found")
    found = docs.withColumn(column, F.when(F.col(text).rlike(pattern), matches))
    values = F.concat(F.transform(column, lambda x: F.coalesce(x["new"], x["old"])), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), values, lambda a, b: F.concat(a, b)), "")
    replaced = F.size(F.filter(column, lambda x: x["new"].isNotNull()))
    return found.withColumns({
        "n_replaced": F.when(F.col(column).isNull(), 0).otherwise(replaced).cast("long"),
        text: F.when(F.col(column).isNull(), F.col(text)).otherwise(joined),
    }).drop(column)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal numbers, addresses and dates replaced by pseudonyms."""
    return pseudonymize(corpus_table(spark, data_dir, "documents"), key).select("doc_id", "text", "n_replaced")
