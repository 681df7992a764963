"""Replace personal data and secrets by keyed surrogates of the same kind and format.

Everything is a column expression. A text is cut at its entities, each entity is
replaced on its own, and the parts are joined again, so other text never changes.

* Numbers (phones, cards and accounts, social security numbers, IP addresses) go
  through a keyed permutation of their digits: spacing and punctuation stay, and
  two different numbers can never receive the same surrogate.
* E-mail addresses, IBANs, keys and tokens are derived from a keyed hash long
  enough to keep them distinct, in the alphabet and length of the original.
* People introduced by a title receive names of the same gender and script. Each
  word of a name is mapped on its own and wherever it recurs in the text, so later
  mentions still refer to the same person. Candidates that the text already uses,
  or that were given to another word, are passed over.

The same entity gets the same surrogate in every document. Without the key the
surrogates can neither be recomputed nor turned back, so it must stay secret:
``release_key`` takes it from a setting of the session, or draws one for the run.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_IN_WORD = r"(?<![\p{L}\p{N}])"
NOT_ON = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Patterns by kind, in the order in which they are tried at a position.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,63}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "iban": NOT_IN_WORD + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<=[A-Z]{2}\d{2}.{11,34})" + NOT_ON,
    "access_key": NOT_IN_WORD + r"(?:AKIA|ASIA)[A-Z0-9]{16}" + NOT_ON,
    "secret": NOT_IN_WORD + r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9_-]{16,120})" + NOT_ON,
    "ip": r"(?<![\p{L}\p{N}.])" + OCTET + r"(?:\." + OCTET + r"){3}(?![\p{L}\p{N}]|\.\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})" + NOT_ON,
    "account": r"(?<![\p{L}\p{N}.,-])(?:\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{1,7}|\d{13,19})" + NOT_ON,
}

# A cheap test of where an entity can start: at the start of a run of characters that has a digit, an at sign
# or the prefix of a key. It spares the patterns nearly all positions of ordinary prose.
START = NOT_IN_WORD + r"(?=[^\s@0-9]{0,64}[@0-9]|AKIA|ASIA|gh[pousr]_|sk-|xox)"
ENTITY = START + "(?:" + "|".join(PATTERNS.values()) + ")"

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н")
NAME = r"\p{Lu}[\p{Ll}\p{Lo}]+(?:[-'’]\p{Lu}\p{Ll}+)?"
PERSON = ("(?=[" + "".join(sorted({t[0] for t in FEMALE_TITLES + MALE_TITLES})) + "])" + NOT_IN_WORD + "(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\.? " + NAME + "(?: " + NAME + "){0,2}")

# Given names by gender and script, and the syllables of invented family names.
GIVEN = {
    ("f", "latin"): "Ada Bianca Clara Diana Elena Flora Greta Helena Irene Julia Karla Lena Maria Nora Olivia Paula Rita Sofia Tara Vera",
    ("m", "latin"): "Adam Boris Carlo David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marco Noel Oscar Paul Rolf Simon Tomas Victor",
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Лидия Мария Нина Ольга Полина Раиса София Тамара",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Леонид Максим Никита Олег Павел Роман Тимур",
}
FAMILY = {
    "latin": "ba be bo da de do fa fe ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va",
    "cyrillic": "ба бе бо ва ве во да де до ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то",
}
LETTERS = "ABCDEFGHIJKLMNOP"
TRIES = 12
KEY_SETTING = "spark.subledger.surrogateKey"

# Months and days that are also family names: they count as names only right after a title.
CALENDAR = ("January February March April May June July August September October November December "
            "Monday Tuesday Wednesday Thursday Friday Saturday Sunday Januar Februar März Mai Juni Juli Oktober Dezember "
            "Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag")
AFTER_TITLE = r"(?<=" + NOT_IN_WORD + "(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\.? (?:|[\p{L}'’-]{1,40} |[\p{L}'’-]{1,40} [\p{L}'’-]{1,40} ))"


def release_key(spark: SparkSession) -> str:
    """The secret key of ``spark.subledger.surrogateKey``; unset, a random one, so that no later run repeats the surrogates."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _hash(key: str, *parts: Column | str) -> Column:
    """128 hexadecimal digits that depend on the key and all parts."""
    columns = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.sha2(F.concat_ws("\u001f", F.lit(key), *columns).cast("binary"), 512)


def _number(digest: Column, at: int | Column, digits: int = 13) -> Column:
    """A non-negative long read from ``digits`` hexadecimal digits of a hash."""
    return F.conv(F.substr(digest, at if isinstance(at, Column) else F.lit(at), F.lit(digits)), 16, 10).cast("long")


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Four rounds of a Feistel network: a bijection of (left, right) below the given sizes, as a struct of longs."""
    def two_rounds(pair: Column, turn: Column) -> Column:
        new = F.pmod(pair["left"] + _number(_hash(key, "left", turn, tweak, pair["right"].cast("string")), 1), left_size)
        return _bound(new, lambda x: F.struct(x.alias("left"), F.pmod(
            pair["right"] + _number(_hash(key, "right", turn, tweak, x.cast("string")), 1), right_size).alias("right")))
    return F.aggregate(F.array(F.lit("1"), F.lit("2")), F.struct(left.alias("left"), right.alias("right")), two_rounds)


def _as_digits(value: Column, width: Column) -> Column:
    return F.lpad(value.cast("string"), width, F.lit("0"))


def _bound(value: Column, then) -> Column:
    """Evaluate ``value`` once and hand it to ``then`` (a let-expression)."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _luhn(digits: Column) -> Column:
    """Check digit that makes ``digits`` pass the Luhn test."""
    n = F.length(digits)
    doubled = F.transform(F.sequence(F.lit(1), n), lambda i: _bound(
        F.substr(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 0, 2).otherwise(1),
        lambda d: d - F.when(d > 9, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.pmod(F.lit(10) - total % 10, F.lit(10))


def _new_digits(digits: Column, key: str, tweak: Column) -> Column:
    """A keyed permutation of all digit strings of the same length (2 to 24 digits)."""
    def halves(d: Column) -> Column:
        n, half = F.length(d), F.floor(F.length(d) / 2).cast("int")
        return _bound(_permute(F.substr(d, F.lit(1), half).cast("long"), F.substr(d, half + 1, n).cast("long"),
                               F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), n - half).cast("long"), key, tweak),
                      lambda x: F.concat(_as_digits(x["left"], half), _as_digits(x["right"], n - half)))
    return _bound(digits, halves)


def _refill(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced, in order, by those of ``digits``."""
    def at(i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(entity, F.lit(1), i), "[^0-9]", ""))
        own = F.substr(entity, i, F.lit(1))
        return F.when(own.between("0", "9"), F.substr(digits, before, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), at), "")


def _digits_only(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _phone(e: Column, key: str) -> Column:
    """The country code stays; all other digits are permuted."""
    code = F.regexp_extract(e, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substr(e, F.length(code) + 1, F.length(e))
    return F.concat(code, _bound(_new_digits(_digits_only(rest), key, F.concat(F.lit("phone"), code)), lambda d: _refill(rest, d)))


def _account(e: Column, key: str) -> Column:
    """Permuted digits; a number that passes the Luhn test gets one that passes it too."""
    body = F.regexp_replace(_digits_only(e), "[0-9]$", "")
    off = F.pmod(F.right(e, F.lit(1)).cast("int") - _luhn(body), F.lit(10))
    return _bound(_new_digits(body, key, F.lit("account")), lambda b: _refill(
        e, F.concat(b, F.pmod(_luhn(b) + off, F.lit(10)).cast("string"))))


def _ip(e: Column, key: str) -> Column:
    octets, size = F.split(e, r"\."), F.lit(65536)
    half = lambda i: F.element_at(octets, i).cast("long") * 256 + F.element_at(octets, i + 1).cast("long")
    return _bound(_permute(half(1), half(3), size, size, key, F.lit("ip")), lambda x: F.concat_ws(".", *(
        y.cast("string") for v in (x["left"], x["right"]) for y in (F.floor(v / 256), v % 256))))


def _syllables(digest: Column, count: int, script: str = "latin") -> Column:
    table = F.split(F.lit(FAMILY[script]), " ")
    return _bound(digest, lambda d: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.element_at(
        table, (_number(d, i * 4 + 1, 4) % 32 + 1).cast("int"))), ""))


def _email(e: Column, key: str) -> Column:
    """An invented mailbox at an invented domain; equal mailboxes and domains stay equal."""
    box, domain = F.substring_index(F.lower(e), "@", 1), F.substring_index(F.lower(e), "@", -1)
    return F.concat(_syllables(_hash(key, "mailbox", box), 16), F.lit("@"),
                    _syllables(_hash(key, "domain", domain), 12), F.lit(".example"))


def _in_alphabet(e: Column, key: str, kept: Column) -> Column:
    """Capitals and digits become others, after the first ``kept`` characters."""
    plain = F.replace(e, F.lit(" "))

    def at(i: Column, digest: Column) -> Column:
        own = F.substr(e, i, F.lit(1))
        new = F.substr(digest, F.length(F.replace(F.substr(e, F.lit(1), i), F.lit(" "))), F.lit(1))
        return (F.when(i <= kept, own)
                .when(own.between("0", "9"), (F.conv(new, 16, 10).cast("int") % 10).cast("string"))
                .when(own.between("A", "Z"), F.translate(new, "0123456789abcdef", LETTERS))
                .when(own.between("a", "z"), F.translate(new, "0123456789abcdef", LETTERS.lower())).otherwise(own))
    return _bound(F.concat(_hash(key, "text", plain), _hash(key, "more", plain)), lambda digest: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(e)), lambda i: at(i, digest)), ""))


def _iban(e: Column, key: str) -> Column:
    """An account in the same country, grouped alike, with the check digits that belong to it."""
    def value(c: Column) -> Column:
        return F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)

    def checked(new: Column) -> Column:
        moved = F.concat(F.replace(F.substr(new, F.lit(5), F.length(new)), F.lit(" ")), F.substr(new, F.lit(1), F.lit(2)), F.lit("00"))
        rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
            (a * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97))
        return F.concat(F.substr(new, F.lit(1), F.lit(2)), _as_digits(98 - rest, F.lit(2)), F.substr(new, F.lit(5), F.length(new)))
    return _bound(_in_alphabet(e, key, F.lit(2)), checked)


def _hex(e: Column, key: str) -> Column:
    """Lower-case hexadecimal digits, as many as in ``e`` and the same for either case of it."""
    return F.substr(_hash(key, "hex", F.lower(e)), F.lit(1), F.length(e))


def _replace(e: Column, key: str) -> Column:
    """The surrogate of one entity that is not part of a name."""
    is_a = lambda kind: e.rlike("^(?:" + PATTERNS[kind] + ")$")
    return (F.when(e.contains("@"), _email(e, key))
            .when(is_a("access_key"), _in_alphabet(e, key, F.lit(4)))
            .when(e.rlike("^[0-9a-f]{32,128}$") & ~e.rlike("^[0-9]+$"), _hex(e, key))
            .when(e.rlike("^[0-9A-F]{32,128}$") & ~e.rlike("^[0-9]+$"), F.upper(_hex(e, key)))
            .when(is_a("iban"), _iban(e, key))
            .when(is_a("ip"), _ip(e, key))
            .when(is_a("ssn"), _bound(_new_digits(_digits_only(e), key, F.lit("ssn")), lambda d: _refill(e, d)))
            .when(is_a("phone"), _phone(e, key))
            .when(e.rlike("^[0-9 -]+$"), _account(e, key))
            .otherwise(_in_alphabet(e, key, F.length(F.regexp_extract(e, r"^(?:gh[pousr]_|sk-|xox[abp]-)", 0)))))


def _name_words(text: Column) -> Column:
    """Distinct words of the names after a title: word, whether it is a given name, and gender."""
    def words(person: Column) -> Column:
        parts = F.split(person, " ")
        gender = F.when(person.rlike("^(?:" + "|".join(FEMALE_TITLES) + r")\b"), "f").otherwise("m")
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda w, i: F.struct(
            w.alias("word"), (i < F.size(parts) - 2).alias("given"), gender.alias("gender")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), words))


def _candidate(w: Column, tried: Column, key: str) -> Column:
    """The surrogate for a word of a name at the given attempt; the last attempts are long invented names."""
    digest = _hash(key, "name", w["word"], tried.cast("string"))
    options = []
    for script, test in (("cyrillic", r"\p{IsCyrillic}"), ("latin", ".")):
        for gender in ("f", "m"):
            names = GIVEN[gender, script]
            pick = F.element_at(F.split(F.lit(names), " "), (_number(digest, 1) % len(names.split()) + 1).cast("int"))
            options.append((w["word"].rlike(test) & w["given"] & (w["gender"] == gender) & (tried < TRIES - 4), pick))
        options.append((w["word"].rlike(test), F.initcap(_syllables(digest, 4, script))))
    return reduce(lambda c, o: c.when(*o), options[1:], F.when(*options[0]))


def _assign_names(words: Column, text: Column, key: str) -> Column:
    """Map from each word to its surrogate: no two words share one, and none is a word of the text."""
    def in_text(c: Column) -> Column:
        return text.contains(c) & F.regexp_like(text, F.concat(F.lit(NOT_IN_WORD), c, F.lit(NOT_ON)))

    def add(taken: Column, w: Column) -> Column:
        free = F.filter(F.transform(F.sequence(F.lit(0), F.lit(TRIES)), lambda i: _candidate(w, i, key)),
                        lambda c: ~F.exists(taken, lambda t: t["value"] == c) & ~in_text(c))
        return F.when(F.exists(taken, lambda t: t["key"] == w["word"]), taken).otherwise(F.concat(
            taken, F.array(F.struct(w["word"].alias("key"), F.try_element_at(free, F.lit(1)).alias("value")))))

    start = F.array().cast("array<struct<key:string,value:string>>")
    return F.map_from_entries(F.filter(F.aggregate(words, start, add), lambda t: t["value"].isNotNull()))


def with_surrogates(documents: DataFrame, key: str, text: str = "text", count_into: str | None = "n_replaced") -> DataFrame:
    """The rows of ``documents`` with entities in ``text`` replaced and counted in the column ``count_into``, if named.

    NULL stays NULL and an empty text stays empty; both count 0.
    """
    words, names = F.col("_words"), F.col("_names")
    mentions = F.transform(F.map_keys(names), lambda w: F.when(w.isin(CALENDAR.split()), F.concat(F.lit(AFTER_TITLE), w)).otherwise(w))
    any_name = F.concat(F.lit(NOT_IN_WORD + "(?:"), F.array_join(mentions, "|"), F.lit(")" + NOT_ON + "|"), F.lit(ENTITY))
    suspect = F.col(f"`{text}`").rlike(r"[0-9]|@|AKIA|ASIA|gh[pousr]_|sk-|xox") | (F.size(names) > 0)
    found = (documents.withColumn("_words", F.when(F.col(f"`{text}`").rlike(PERSON), _name_words(F.col(f"`{text}`"))))
             .withColumn("_names", F.when(F.size(words) > 0, _assign_names(words, F.col(f"`{text}`"), key)))
             .withColumn("_pattern", F.when(F.size(names) > 0, any_name).otherwise(F.lit(ENTITY)))
             .withColumn("_entities", F.when(suspect, F.regexp_extract_all(F.col(f"`{text}`"), F.col("_pattern"), F.lit(0)))))
    new = F.transform(F.col("_entities"), lambda e: F.coalesce(F.try_element_at(names, e), _replace(e, key)))
    parts = F.split(F.col(f"`{text}`"), F.col("_pattern"), -1)
    joined = F.array_join(F.zip_with(parts, new, lambda p, e: F.concat(p, F.coalesce(e, F.lit("")))), "")
    hit = F.size("_entities") > 0
    if count_into:
        found = found.withColumn(count_into, F.when(hit, F.size("_entities")).otherwise(0))
    return (found.withColumn(text, F.when(hit, joined).otherwise(F.col(f"`{text}`")))
            .drop("_words", "_names", "_pattern", "_entities"))


def anonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents in their own columns, with surrogates in ``text`` and ``n_chars`` brought up to date."""
    replaced = with_surrogates(documents, key, count_into=None)
    if "n_chars" in documents.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return replaced.select(*(F.col(f"`{c}`") for c in documents.columns))


def anonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return with_surrogates(spark.read.parquet(f"{tables}/documents.parquet"), release_key(spark))
