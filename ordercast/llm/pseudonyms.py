"""Pseudonyms for personal data in texts: keyed permutations that keep a value's format.

Everything here is a Spark expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
MONTH = ("(?:January|February|March|April|May|June|July|August|September|October|November|December"
         "|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)")
DATE = "|".join([r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])", r"(?<![\w/])\d{4}/\d{1,2}/\d{1,2}(?![\w/])",
                 *(rf"(?<![\w{x}])\d{{1,2}}{x}\d{{1,2}}{x}\d{{4}}(?!\w|{x}\d)" for x in ("/", r"\.", r"\-")),
                 rf"(?<!\w){MONTH} \d{{1,2}},? \d{{4}}(?!\w)", rf"(?<![\w.])\d{{1,2}} {MONTH},? \d{{4}}(?!\w)"])
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = r"(?<![\w])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
#: Without a country code: ten digits in the North American groups, or a leading 0 and 9 to 11 more.
NATIONAL = "|".join([*(rf"(?<![\w.+-])(?:1{x})?\d{{3}}{x}\d{{3}}{x}\d{{4}}(?!\w|[.-]\d)" for x in ("-", r"\.", " ")),
                     r"(?<![\w.+-])0(?=(?:[ -]?\d){9,11}(?![ -]?\d))\d{1,4}(?:[ -]\d{2,8}){1,4}(?!\w|[.-]\d)"])
COUNTRIES = ("AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL IQ IS IT "
             "JO KW KZ LB LC LI LT LU LV LY MC MD ME MK MR MT MU NL NO PK PL PS PT QA RO RS SA SC SE SI SK SM ST SV TL TN TR "
             "UA VA VG XK").split()
#: Bank account numbers; after a space, only a group with a digit belongs to one, except for the first.
IBAN = (rf"(?<!\w)(?:{'|'.join(COUNTRIES)})\d{{2}}(?:[A-Z0-9]{{11,30}}"
        r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?!\w)")
#: No value starts inside a word, and only e-mail addresses start with a small letter.  Saying so once, ahead of the
#: alternatives, spares trying each of them at every letter of a text.
ANY = rf"(?<!\w)(?:{EMAIL}|(?=[A-Z\d+(])(?:{'|'.join([ADDRESS, DATE, SOCIAL, IBAN, CARD, PHONE, NATIONAL])}))"
#: Days of the 400 years from this date on, after which the calendar repeats: 189 * 773.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)


def permute(value: Column, factors: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below the product of two factors.

    An alternating Feistel network over mixed radices: the number is split into two digits, and
    each round adds a keyed hash of one to the other.  It maps the range onto itself exactly, so
    nothing has to be tried again and different values stay different.  What all rounds share is
    handed from one to the next, as an expression used in a round is computed again in each.
    """
    big, small = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in factors)

    def turn(pair: Column, k: Column) -> Column:
        mark = F.sha2(F.concat_ws(":", pair["name"], k, pair["b"]), 256)
        added = F.conv(F.substring(mark, 1, 12), 16, 10).cast("long")
        size = F.when(k % 2 == 0, pair["big"]).otherwise(pair["small"])
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + added, size).alias("b"), pair["big"].alias("big"),
                        pair["small"].alias("small"), pair["name"].alias("name"))

    name = F.concat_ws(":", F.lit(key), F.lit(kind), big, small)
    start = F.struct(F.call_function("div", value, small).alias("a"), F.pmod(value, small).alias("b"), big.alias("big"),
                     small.alias("small"), name.alias("name"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda pair: pair["a"] * pair["small"] + pair["b"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of 1 to 18 digits among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2)
    changed = permute(digits.cast("long"), (F.pow(F.lit(10), n - half), F.pow(F.lit(10), half)), key, kind)
    return F.lpad(changed.cast("string"), n, "0")


def with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``; everything else stays."""
    def place(state: Column, letter: Column) -> Column:
        is_digit = letter.rlike(r"\d")
        return F.struct(F.concat(state["done"], F.when(is_digit, F.substring(state["left"], 1, 1)).otherwise(letter)).alias("done"),
                        F.when(is_digit, F.substring(state["left"], 2, 99)).otherwise(state["left"]).alias("left"))

    # the digits are the start of a fold, so that they are computed once and not for each letter
    start = F.struct(F.lit("").alias("done"), F.coalesce(digits, F.lit("")).alias("left"))
    return F.aggregate(F.split(text, ""), start, place, lambda state: state["done"])


def luhn_sum(digits: Column, first_doubled: int) -> Column:
    """Weighted digit sum from the right; ``first_doubled`` is 1 or 2, the first place that counts twice."""
    def weighted(letter: Column, k: Column) -> Column:
        digit = letter.cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when((k + 1 + first_doubled) % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighted), F.lit(0), lambda total, x: total + x)


def date_layout(found: Column) -> Column:
    """The date pattern that a matched date is written in.

    Where both orders are possible, dates with dots start with the day and others with the month.
    """
    named = F.regexp_replace(found, "[A-Za-z]+", F.when(found.rlike("[A-Za-z]{4}"), "MMMM").otherwise("MMM"))
    named = F.regexp_replace(F.regexp_replace(named, r"\d{4}", "yyyy"), r"\d+", "d")
    short = found.rlike(r"(?<!\d)\d(?!\d)")
    day, month = F.when(short, "d").otherwise("dd"), F.when(short, "M").otherwise("MM")
    mark = F.regexp_extract(found, r"\d([/.-])", 1)
    day_first = found.rlike(r"^(?:1[3-9]|[2-9]\d)\D|^\d+\.(?:0?\d|1[0-2])\.")
    return (F.when(found.rlike("[A-Za-z]"), named).when(found.rlike(r"^\d{4}"), F.concat(F.lit("yyyy"), mark, month, mark, day))
            .when(day_first, F.concat(day, mark, month, mark, F.lit("yyyy")))
            .otherwise(F.concat(month, mark, day, mark, F.lit("yyyy"))))


def iban_rest(account: Column, country_and_check: Column) -> Column:
    """The remainder by 97 that the check digits of a bank account number make 1."""
    def add(total: Column, letter: Column) -> Column:
        return F.when(letter.rlike(r"\d"), total * 10 + letter.cast("int")).otherwise(total * 100 + F.ascii(letter) - 55) % 97

    return F.aggregate(F.split(F.concat(account, country_and_check), ""), F.lit(0), add)


def card_pseudonym(found: Column, key: str) -> Column:
    """A card number with other digits and a valid check digit, or the value itself if its own is wrong."""
    digits = F.regexp_replace(found, r"\D", "")
    payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(10 - luhn_sum(payload, 1) % 10, F.lit(10)).cast("string")
    return F.when(luhn_sum(digits, 2) % 10 == 0, with_digits(found, F.concat(payload, check))).otherwise(found)


def iban_pseudonym(found: Column, key: str) -> Column:
    """A bank account number with other digits and valid check digits; letters stay."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    account, country = F.substring(plain, F.lit(5), F.lit(30)), F.substring(plain, 1, 2)
    digits = F.regexp_replace(account, r"\D", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.lit(30))
    # each half is permuted depending on the other, so that accounts of one bank do not share a part
    left = permute_digits(left, key, F.concat(F.lit("iban"), right))
    digits = F.concat(left, permute_digits(right, key, F.concat(F.lit("iban"), left)))
    check = F.lpad((98 - iban_rest(with_digits(account, digits), F.concat(country, F.lit("00")))).cast("string"), 2, "0")
    valid = iban_rest(account, F.substring(plain, 1, 4)) == 1
    # a code such as "DE12" may stand before a card number
    last = F.substring(found, F.lit(6), F.lit(40))
    other = F.when(last.rlike(f"^(?:{CARD})$"), F.concat(F.substring(found, 1, 5), card_pseudonym(last, key))).otherwise(found)
    return F.when(valid, F.coalesce(with_digits(found, F.concat(check, digits)), found)).otherwise(other)


def pseudonym(found: Column, key: str) -> Column:
    """The stand-in for a matched value, or the value itself if it is not valid for its kind."""
    digits = F.regexp_replace(found, r"\D", "")

    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    moved = permute(number, (65536, 65536), key, "address")
    address = F.concat_ws(".", *(F.pmod(F.shiftright(moved, k), F.lit(256)) for k in (24, 16, 8, 0)))
    address = F.when(F.exists(octets, lambda x: x > 255), found).otherwise(address)

    day = F.datediff(F.call_function("try_to_date", found, date_layout(found)), F.lit(FIRST_DAY).cast("date")).cast("long")
    inside = day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)
    new_day = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, DAY_FACTORS, key, "date").cast("int"))
    date = F.when(inside, F.call_function("date_format", new_day, date_layout(found))).otherwise(found)

    prefix = F.length(F.regexp_extract(found, r"^(?:\+(\d{1,3})[ .(-])", 1)) + F.length(F.regexp_extract(found, r"^(?:0|1(?=[ .-]))", 0))
    own = F.substring(digits, prefix + 1, F.lit(18))
    phone = with_digits(found, F.concat(F.substring(digits, F.lit(1), prefix), permute_digits(own, key, "phone")))

    name = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(found)), 256)
    email = F.concat(F.lit("user"), F.lpad(F.conv(F.substring(name, 1, 12), 16, 10), 15, "0"), F.lit("@example.com"))

    def is_all(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (F.when(found.contains("@"), email).when(is_all(ADDRESS), address).when(is_all(DATE), date)
            .when(is_all(SOCIAL), with_digits(found, permute_digits(digits, key, "social")))
            .when(found.rlike("^[A-Z]"), iban_pseudonym(found, key))
            .when(is_all(CARD) & ~found.rlike(r"^[+(]"), card_pseudonym(found, key)).otherwise(phone))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in whole texts by stand-ins of the same format.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``text``
    and ``n_replaced`` per document.  The same value gets the same stand-in in all documents under
    one ``key``, which has to be kept secret.

    Payment card numbers (valid by their check digit), bank account numbers (IBAN, likewise),
    IPv4 addresses, dates of 1800 to 2199, US social security numbers and phone numbers are permuted
    within their format; cards and accounts get valid check digits, a phone number keeps its country
    code or leading 0.  Dates are year-month-day, day-month-year or month-day-year in numbers, or have
    an English month name; years have four digits.  E-mail addresses become an
    alias.  Values that look alike but are not valid stay.  Null texts stay null, and a text
    without such values is returned as it is.
    """
    text = F.col("text")
    found = F.when(text.rlike(ANY), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(gaps, "changed", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    differ = F.filter(F.zip_with("found", "changed", lambda old, new: old != new), lambda x: x)
    return (docs.select("doc_id", "text", found.alias("found"))
            .withColumn("changed", F.transform("found", lambda value: pseudonym(value, key)))
            .select("doc_id", F.when(F.col("found").isNull(), text).otherwise(joined).alias("text"),
                    F.when(F.col("found").isNull(), 0).otherwise(F.size(differ)).alias("n_replaced")))
