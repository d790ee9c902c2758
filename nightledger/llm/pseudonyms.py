"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, network addresses, dates and mail addresses are
found and validated, and each is replaced by another one of the same format: a
Feistel network, keyed by a secret, permutes the values of a format among
themselves. Equal values get equal pseudonyms in all texts, different values
get different ones, and without the key none can be traced back.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Dates from 1900 to 2099 are permuted among themselves: 73,049 days = 17 x 4,297.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: In the order in which they are tried where several could begin.
PATTERNS = {
    # One character class for the whole domain: Java matches a repeated group by recursion, which long domains would exhaust.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "address": rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "date": r"(?<![0-9A-Za-z./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2}|[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2})(?![0-9A-Za-z/-])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9A-Za-z+]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])|\+[0-9]{8,15}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9A-Za-z])",
}
KINDS = tuple(PATTERNS)
#: All but mail addresses begin with one of a few characters; looking for these first is many times faster.
_NUMBERS = rf"(?=[0-9+(])(?:{'|'.join(PATTERNS[k] for k in KINDS if k != 'email')})"
_ANY = f"{PATTERNS['email']}|{_NUMBERS}"
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed hash as hex digits."""
    return F.sha2(F.concat_ws(":", F.lit(key), *(x.cast("string") for x in parts), F.lit(key)), 512)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def permute_pair(left: Column, right: Column, sides: tuple[Column, Column], key: str) -> Column:
    """A keyed permutation of the pairs below ``sides``, as a struct (x, y)."""
    start = F.struct(left.cast("long").alias("x"), right.cast("long").alias("y"), sides[0].cast("long").alias("m"), sides[1].cast("long").alias("n"))

    def turn(s: Column, k: Column) -> Column:
        shift = F.conv(F.substring(_keyed(key, k, s["n"], s["y"]), 1, 15), 16, 10).cast("long")
        return F.struct(s["y"].alias("x"), F.pmod(s["x"] + F.pmod(shift, s["m"]), s["m"]).alias("y"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits as another one of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sides = tuple(F.pow(F.lit(10), n).cast("long") for n in (half, rest))
    pair = permute_pair(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), sides, key)
    return _let(pair, lambda p: F.concat(F.lpad(p["x"].cast("string"), half, "0"), F.lpad(p["y"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of ten for valid card numbers."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substr(digits, -k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _put_digits(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, and all else as it was."""
    def put(s: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        return F.struct(F.concat(s["out"], F.when(is_digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("out"), F.when(is_digit, s["at"] + 1).otherwise(s["at"]).alias("at"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def _card(value: Column, key: str) -> Column:
    """The first digit, which names the network, stays; the last is the check digit of the others."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key))
    new = _let(body, lambda x: F.concat(x, F.pmod(-luhn_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _let(new, lambda x: _put_digits(value, x)))


def _phone(value: Column, key: str) -> Column:
    """The last ten digits change, however the number is written; of shorter ones, all after the first three."""
    digits = _digits(value)
    own = F.when(F.length(digits) < 10, F.length(digits) - 3).otherwise(F.lit(10))
    new = F.concat(F.substr(digits, F.lit(1), F.length(digits) - own), permute_digits(F.substr(digits, -own, own), key))
    return _let(new, lambda x: _put_digits(value, x))


def _address(value: Column, key: str) -> Column:
    octet = [F.split_part(value, F.lit("."), F.lit(k)).cast("int") for k in (1, 2, 3, 4)]
    pair = permute_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (F.lit(65536), F.lit(65536)), key)
    return _let(pair, lambda p: F.concat_ws(".", *(x.cast("string") for s in ("x", "y") for x in (F.floor(p[s] / 256), p[s] % 256))))


def _date(value: Column, key: str) -> Column:
    """The date in the first format in which it is one; null if it is none."""
    def read(form: str) -> Column:
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY))
        return F.when((F.length(value) == len(form)) & day.isNotNull(), F.struct(day.alias("day"), F.lit(form).alias("form")))

    a, b = DATE_SIDES
    found = F.coalesce(*(read(form) for form in DATE_FORMATS))
    moved = lambda x: F.struct(permute_pair(F.floor(x["day"] / b), x["day"] % b, (F.lit(a), F.lit(b)), key).alias("to"), x["form"].alias("form"))
    written = lambda x: F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), (x["to"]["x"] * b + x["to"]["y"]).cast("int")), x["form"])
    return _let(found, lambda x: F.when(x.isNotNull(), _let(moved(x), written)))


def _email(value: Column, key: str) -> Column:
    """Letters and digits change within their kind; marks and the top-level domain stay."""
    whole = F.regexp_extract(value, r"^(.*)(\.[A-Za-z]+)$", 1)
    half = F.floor(F.length(whole) / 2).cast("int")

    def shifted(text: Column, other: Column, k: Column) -> Column:
        def one(c: Column, i: Column, stream: Column) -> Column:
            by = F.conv(F.substr(stream, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turned = lambda first, n: F.char((F.ascii(c) - ord(first) + by) % n + ord(first))
            return F.when(c.rlike("^[a-z]$"), turned("a", 26)).when(c.rlike("^[A-Z]$"), turned("A", 26)).when(c.rlike("^[0-9]$"), turned("0", 10)).otherwise(c)

        return _let(_keyed(key, k, other), lambda stream: F.array_join(F.transform(F.split(text, ""), lambda c, i: one(c, i, stream)), ""))

    start = F.struct(F.substr(whole, F.lit(1), half).alias("x"), F.substr(whole, half + 1, F.length(whole) - half).alias("y"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, k: F.struct(s["y"].alias("x"), shifted(s["x"], s["y"], k).alias("y")))
    return _let(done, lambda s: F.concat(s["x"], s["y"], F.regexp_extract(value, r"\.[A-Za-z]+$", 0)))


def _replaced(value: Column, key: str) -> Column:
    """A struct of the kind and the pseudonym; both null for a value that isn't valid."""
    makers = {"email": _email, "address": _address, "date": _date, "phone": _phone, "card": _card}
    kind = F.lit(None).cast("string")
    new = F.lit(None).cast("string")
    for name in reversed(KINDS):
        is_kind = value.rlike(rf"^(?:{PATTERNS[name]})$")
        kind, new = F.when(is_kind, F.lit(name)).otherwise(kind), F.when(is_kind, makers[name](value, f"{key}:{name}")).otherwise(new)
    return F.struct(F.when(new.isNotNull(), kind).alias("kind"), F.coalesce(new, value).alias("value"))


def pseudonymise(docs: DataFrame, key: str, column: str = "text", counts: str | None = None) -> DataFrame:
    """The table with personal data in ``column`` replaced; other columns stay, whatever their names.

    With ``counts``, a column of that name gives how many values of each kind
    were replaced. A null text stays null. Card numbers that fail their check
    digit and dates that don't exist stay as they are. Each row is treated by
    itself, so repeated rows stay equal.
    """
    text = F.col(f"`{column}`").cast("string")
    has_mail = text.contains("@")
    values = F.when(has_mail, F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(_NUMBERS), F.lit(0)))
    gaps = F.when(has_mail, F.split(text, _ANY, -1)).otherwise(F.split(text, _NUMBERS, -1))
    spare = "_found"
    while spare in docs.columns:
        spare += "_"
    out = docs.withColumn(spare, values).withColumn(spare, F.when(F.size(spare) > 0, F.transform(spare, lambda value: _replaced(value, key))))
    joined = F.array_join(F.zip_with(gaps, spare, lambda gap, x: F.concat(gap, F.coalesce(x["value"], F.lit("")))), "")
    changed = {column: F.when(F.col(spare).isNotNull(), joined).otherwise(text)}
    if counts:
        changed[counts] = F.struct(*(F.coalesce(F.size(F.filter(spare, lambda x: x["kind"] == kind)), F.lit(0)).cast("long").alias(kind) for kind in KINDS))
    return out.withColumns(changed).drop(spare)
