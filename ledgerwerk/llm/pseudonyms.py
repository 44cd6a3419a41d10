"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

Each value found is checked (card and bank account numbers by their check digits, social-security numbers and
IP addresses by their ranges, phone numbers by their length, dates by the calendar) and then permuted by a keyed Feistel network within its format: digits stay digits, letters
stay letters, and punctuation stays in place.  The permutation depends on the key alone, so a value gets one
pseudonym in all documents, and two values never share one.  Everything runs as built-in functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.store import table

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
#: Ten digits between spaces, which are a phone number only if area and exchange begin with 2 to 9.
SPACED_PHONE = r"[2-9]\d\d [2-9]\d\d \d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
#: International bank account numbers, unbroken or in groups of four; each group after the bank's code holds a digit.
ACCOUNT = (r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
           r"(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)")
IP = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"
#: Numbers side by side, 13 digits or more in all, up to the next date, social-security or phone number.
NUMBERS = (rf"(?=\d(?:[ -]?\d){{12}})\d++(?:(?:-| (?!(?:{DATE}|{SOCIAL}|{PHONE})(?!\w|[.-]\d)))\d++(?!\w|\.\d))*+")
#: How cards group their digits, the most usual first.
CARDS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}",
         r"\d{8}[ -]\d{8}", r"\d{6}[ -]\d{13}", r"\d{4}[ -]\d{4}[ -]\d{5}", r"\d{4}(?:[ -]\d{3}){3}")
#: Any other grouping, looked for only where numbers begin, since one in ten sequences has a valid check digit.
OTHER_CARD = r"\d(?:[ -]?\d){12,18}"
#: What can be personal, tried in this order at each place; none may touch another letter or digit.
ANY = rf"(?<![\w.+-])(?:{EMAIL}|{DATE}|{IP}|{SOCIAL}|{PHONE}|{ACCOUNT}|{NUMBERS}|{SPACED_PHONE})(?!\w|[.-]\d)"
#: Dates are permuted within these months from 1900-01 on: days 1 to 12 among themselves, and later days likewise.
DATE_MONTHS = 2430
EARLY_DAYS, LATE_DAYS = (162, 180), (200, 224)
#: Social-security numbers: areas 001 to 999 but for 666, with groups 01 to 99, and serials 0001 to 9999.
SOCIAL_NUMBERS = (998 * 99, 9999)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of `value`: a lambda's argument is computed once, an outer expression anew for every use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _noise(key: str, turn: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value), 256)


def _shift(text: Column, noise: Column, sign: int = 1) -> Column:
    """Move each letter and digit of `text` within its own kind by the digits of `noise`."""
    def one(place: Column) -> Column:
        letter = F.substring(text, place, F.lit(1))
        step = F.conv(F.substring(noise, 2 * ((place - 1) % 32) + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(letter)
        moved = [F.when(letter.between(low, high), F.char(F.lit(ord(low)) + (code - ord(low) + step) % size))
                 for low, high, size in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26))]
        return F.coalesce(*moved, letter)

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")
                  ).otherwise(text)


def permute(text: Column, key: str) -> Column:
    """A keyed permutation of `text` among the texts of its format, alike for upper and lower case."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))

    def turn(state: Column, number: Column) -> Column:
        left, right = state.getField("l"), state.getField("r")
        odd = number % 2 == 1
        return F.struct(F.when(odd, _shift(left, _noise(key, number, F.lower(right)))).otherwise(left).alias("l"),
                        F.when(odd, right).otherwise(_shift(right, _noise(key, number, F.lower(left)))).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: F.concat(s.getField("l"), s.getField("r")))


def _permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs (0 to sizes[0] - 1, 0 to sizes[1] - 1)."""
    def noise(turn: Column, value: Column) -> Column:
        return F.conv(F.substring(_noise(key, turn, value.cast("string")), 1, 12), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        l, r = state.getField("l"), state.getField("r")
        odd = number % 2 == 1
        return F.struct(F.when(odd, (l + noise(number, r)) % sizes[0]).otherwise(l).alias("l"),
                        F.when(odd, r).otherwise((r + noise(number, l)) % sizes[1]).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return done.getField("l"), done.getField("r")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))


def _fill(format_: Column, digits: Column) -> Column:
    """`format_` with its digits replaced by `digits`, in order."""
    def one(place: Column) -> Column:
        letter = F.substring(format_, place, F.lit(1))
        return F.when(letter.between("0", "9"),
                      F.substring(digits, F.length(_digits(F.substring(format_, F.lit(1), place))), F.lit(1))
                      ).otherwise(letter)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(format_)), one), "")


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute(F.substring(digits, F.lit(1), F.length(digits) - 1), key + "card")
    whole = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _valid)
    return _fill(value, F.get(whole, F.lit(0)))


def _cards(value: Column, key: str) -> Column:
    """`text`, the numbers of `value` with each card among them replaced, and `n`, how many cards there are."""
    def ahead(groups: Column) -> Column:
        return F.transform(groups, lambda group, i: F.struct(group.alias("group"), i.alias("i"), F.regexp_replace(
            F.array_join(F.slice(groups, i + 1, F.lit(19)), ""), "^[ -]", "").alias("rest")))

    def valid(place: Column, layouts: tuple[str, ...]) -> Column:
        tried = F.array(*(F.regexp_extract(place.getField("rest"), rf"^(?:{x})(?!\d)", 0) for x in layouts))
        return F.get(F.filter(tried, lambda c: (c != "") & _valid(_digits(c))), F.lit(0))

    def card(place: Column) -> Column:
        return F.struct(place.getField("group").alias("group"), valid(place, CARDS).alias("card"),
                        F.when(place.getField("i") == 0, valid(place, (OTHER_CARD,))).alias("other"))

    def length(found: Column) -> Column:
        return F.size(F.split(found, "[ -]"))

    def replaced(places: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            text, skip, n = (state.getField(name) for name in ("text", "skip", "n"))
            group, usual, other = (place.getField(name) for name in ("group", "card", "other"))
            alone = other.isNotNull() & ~F.exists(F.slice(places, F.lit(1), length(other)),
                                                  lambda p: p.getField("card").isNotNull())
            found = F.coalesce(usual, F.when(alone, other))
            new = F.concat(text, F.regexp_extract(group, "^[ -]?", 0), _card(found, key))
            return F.when(skip > 0, after(text, skip - 1, n)).when(
                found.isNotNull(), after(new, length(found) - 1, n + 1)).otherwise(after(F.concat(text, group), F.lit(0), n))

        return F.aggregate(places, after(F.lit(""), F.lit(0), F.lit(0)), step, lambda s: F.struct(
            s.getField("text").alias("text"), s.getField("n").alias("n")))

    def after(text: Column, skip: Column, n: Column) -> Column:
        return F.struct(text.alias("text"), skip.alias("skip"), n.alias("n"))

    groups = F.regexp_extract_all(value, F.lit(r"[ -]?\d+"), F.lit(0))
    return _once(F.transform(_once(groups, ahead), card), replaced)


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    left, right = _permute_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key + "ip")
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(
        ".", *(F.floor(h / 256).cast("string") if high else (h % 256).cast("string")
               for h in (left, right) for high in (True, False))))


def _permute_day(day: Column, key: str) -> Column:
    """A keyed permutation of dates that keeps days 1 to 12 apart from later ones; null outside `DATE_MONTHS`.

    A date that only reads as day before month thus never turns into one that also reads the other way.
    """
    first = F.lit("1900-01-01").cast("date")

    def late_before(month: Column) -> Column:
        """How many days after a 12th lie before `month`."""
        return F.datediff(F.add_months(first, month), first) - 12 * month

    def from_pair(number: Column, sizes: tuple[int, int], name: str) -> Column:
        left, right = _permute_pair(F.floor(number / sizes[1]), number % sizes[1], sizes, key + name)
        return (left * sizes[1] + right).cast("int")

    def late(number: Column) -> Column:
        guess = F.floor(number * 12 / (365.2425 - 144)).cast("int")
        month = F.greatest(*(F.when(late_before(guess + i) <= number, guess + i) for i in (-1, 0, 1)))
        return F.date_add(first, number + 12 * (month + 1))

    def early(number: Column) -> Column:
        return F.date_add(F.add_months(first, F.floor(number / 12).cast("int")), number % 12)

    month = (F.year(day) - 1900) * 12 + F.month(day) - 1
    return F.when(month.between(0, DATE_MONTHS - 1), F.when(
        F.day(day) <= 12, _once(from_pair(month * 12 + F.day(day) - 1, EARLY_DAYS, "early"), early)).otherwise(
        _once(from_pair(late_before(month) + F.day(day) - 13, LATE_DAYS, "late"), late)))


def _date(value: Column, key: str) -> Column:
    """Slashes stand between month and day, or between day and month where only that is a date."""
    layouts = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
    read = F.array(*(F.try_to_timestamp(value, F.lit(layout)).cast("date") for layout in layouts))

    def written(days: Column) -> Column:
        return _once(_permute_day(F.get(F.array_compact(days), F.lit(0)), key + "date"), lambda new: F.coalesce(
            *(F.when(F.get(days, F.lit(i)).isNotNull(), F.date_format(new, x)) for i, x in enumerate(layouts))))

    return _once(read, written)


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, at, n).cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)

    def written(pair: Column) -> Column:
        left, right = pair.getField("l"), pair.getField("r")
        new = F.floor(left / 99) + 1
        return F.format_string("%03d-%02d-%04d", new + F.when(new >= 666, 1).otherwise(0), left % 99 + 1, right + 1)

    left, right = _permute_pair(place * 99 + group - 1, serial - 1, SOCIAL_NUMBERS, key + "social")
    return F.when((area > 0) & (area != 666) & (group > 0) & (serial > 0),
                  _once(F.struct(left.alias("l"), right.alias("r")), written))


def _remainder(account: Column) -> Column:
    """Remainder by 97 of digits and letters, a letter standing for 10 to 35."""
    def step(rest: Column, letter: Column) -> Column:
        return F.when(letter.between("0", "9"), rest * 10 + F.ascii(letter) - 48).otherwise(
            rest * 100 + F.ascii(letter) - 55) % 97

    return F.aggregate(F.regexp_extract_all(account, F.lit("."), F.lit(0)), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """A valid account number of the same country, its letters and digits in the same places."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, inner = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def written(new: Column) -> Column:
        check = F.format_string("%02d", 98 - _remainder(F.concat(new, country, F.lit("00"))))
        whole = F.concat(country, check, new)
        return F.when(value.contains(" "), F.regexp_replace(whole, "(.{4})(?=.)", "$1 ")).otherwise(whole)

    return F.when(_remainder(F.concat(inner, F.substring(plain, 1, 4))) == 1,
                  _once(permute(inner, key + "account"), written))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.when(F.length(_digits(value)).between(7, 15),
                  F.concat(country, _fill(rest, permute(_digits(rest), key + "phone"))))


def _email(value: Column, key: str) -> Column:
    """Only the last part of the domain stays; addresses of one domain share their new one."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    top = F.substring_index(domain, ".", -1)
    return F.concat(permute(name, key + "email"), F.lit("@"), permute(
        F.substring(domain, F.lit(1), F.length(domain) - F.length(top)), key + "domain"), top)


def pseudonym(value: Column, key: str) -> Column:
    """`text`, the pseudonym of what `ANY` matches, and `n`, the values in it; null text if the value fails its check."""
    def one(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(1).alias("n"))

    return (F.when(value.contains("@"), one(_email(value, key)))
            .when(value.rlike(f"^(?:{DATE})$"), one(_date(value, key)))
            .when(value.rlike(f"^{IP}$"), one(_ip(value, key)))
            .when(value.rlike(f"^{SOCIAL}$"), one(_social(value, key)))
            .when(value.rlike(f"^(?:{PHONE}|{SPACED_PHONE})$"), one(_phone(value, key)))
            .when(value.rlike("^[A-Z]"), one(_account(value, key)))
            .otherwise(_cards(value, key)))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal values in `text` replaced, and `n_replaced`, the number of values that changed.

    Null texts stay null.  The key is part of the query plan, so plans and event logs of this job are secret too.
    An existing column `n_replaced` is replaced.
    """
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    pairs = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    found = F.when(text.rlike(r"@|\d\d|\d\.\d"), pairs)
    marked = docs.withColumn("_found", found)
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), F.col("_found"),
                                     lambda gap, pair: F.concat(gap, F.coalesce(pair.getField("new").getField("text"), pair.getField("old"),
                                                                              F.lit("")))), "")
    changed = F.aggregate("_found", F.lit(0), lambda n, p: n + F.when(
        p.getField("old") != p.getField("new").getField("text"), p.getField("new").getField("n")).otherwise(0))
    return marked.withColumn("n_replaced", F.when(F.col("_found").isNull(), 0).otherwise(changed)).withColumn(
        "text", F.when(F.col("n_replaced") > 0, joined).otherwise(text)).drop("_found")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under pseudonyms.

    The key is the session setting ledgerwerk.pseudonym.key; without it, each run links its own values only.
    """
    key = spark.conf.get("ledgerwerk.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonymised(table(spark, data_dir, "documents").select("doc_id", "text"), key)
