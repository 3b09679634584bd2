r"""Replace personal data by surrogates of the same kind and format.

Mail and network addresses, phone, card, account and social security numbers,
secrets and titled names are found by patterns.  Once a text names a person with a title, the words of
that name are replaced wherever else they stand in the text.  A surrogate follows from the entity and a key
alone, so all mentions of an entity in a corpus get the same one.  Numbers are
permuted within their length and keep their separators, so two never meet.
Whoever knows the key can undo these permutations: keep it as secret as the texts.
Names keep gender and script.  Before texts are rewritten, one aggregation over
all entities checks that no two share a surrogate; if any do, the surrogates are
drawn again from a larger range.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written

#: Titles that precede a name, by the gender they tell.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora",
                "Señorita", "Sra", "Srta", "Signora", "Госпожа"],
          "m": ["Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин"],
          "any": ["Dr", "Doctor", "Prof", "Professor", "Mx", "Доктор", "Профессор"]}
_ALL_TITLES = "|".join(t for titles in TITLES.values() for t in titles)
# Most places in a text fail at a look at the first letter and never try the whole list.
_TITLE = rf"(?=[{''.join(sorted({t[0] for t in _ALL_TITLES.split('|')}))}])(?:{_ALL_TITLES})"
#: Words that headlines capitalise after a name; they are not replaced elsewhere.
NO_NAMES = ["a", "an", "and", "as", "at", "but", "by", "for", "from", "has", "he", "her", "his", "i",
            "in", "is", "it", "no", "not", "of", "on", "or", "she", "the", "they", "to", "was",
            "we", "who", "will", "with", "you", "der", "die", "das", "und", "el", "la", "le", "les",
            "y", "et", "и", "в", "на", "не"]

EMAIL = (r"(?<![\p{L}\p{N}._%+'-])[\p{L}\p{N}._%+'-]++@"
         r"[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+")
SECRET = (r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])"
          # the words are only looked for behind the mark that follows them
          r"|(?<=[:=]\s?[\"']?)(?:"
          r"(?<=(?:token|key|secret|password|passwd)\s?[:=]\s?[\"']?)[0-9A-Za-z+/_.-]{12,200}"
          # a capitalised word may also open a list, so what follows must hold a digit
          r"|(?<=(?i:token|key|secret|password|passwd)\s?[:=]\s?[\"']?)"
          r"(?=[A-Za-z+/_.-]{0,199}\d)[0-9A-Za-z+/_.-]{12,200})")
ADDRESS = (r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
           r"(?!\d|\.\d)")
_HEX = "[0-9a-fA-F]{1,4}"
LONG_ADDRESS = (rf"(?<![0-9A-Za-z:.])(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}"
                rf"|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z:])")
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,2})?(?![0-9A-Za-z])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?!\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
         r"(?!\d)"
         # with a country code in any grouping, and five pairs of digits
         r"|(?<![\d+])\+(?=(?:[ .()-]{0,2}\d){8})\d{1,4}(?:[ .-]?\(?\d{2,12}\)?){1,5}(?!\d)"
         r"|(?<![\d+.,-])0\d(?<gap>[ .-])\d{2}(?:\k<gap>\d{2}){3}(?![ .-]?\d)")
NAME = r"\p{Lu}[\p{L}'-]++"
_TITLED = rf"(?:{_TITLE}\.? )++"
PERSON = rf"(?<!\p{{L}}){_TITLED}(?:\p{{Lu}}\. ){{0,3}}{NAME}(?: (?:\p{{Lu}}\. )?{NAME}){{0,2}}"
_NUMBERS = rf"(?=[\d+(])(?:{CARD}|{SOCIAL_SECURITY}|{PHONE})"
#: Any entity.  Behind a letter only numbers begin, so the inside of words is passed quickly.
PATTERN = (rf"(?:(?<![A-Za-z])|(?=[\d+(]))(?:{EMAIL}|{SECRET}|(?=\d){ADDRESS}|{LONG_ADDRESS}|{ACCOUNT}"
           rf"|{_NUMBERS}|{PERSON})")
#: What every entity contains; texts without it are left alone.
HINT = rf"[@=:\d]|{_TITLE}\.? \p{{Lu}}|[a-fA-F]{{32}}"

_CONSONANTS = {"latin": "bdfghklmnprstvzj", "cyrillic": "бдфгхклмнпрствзж"}
_VOWELS = {"latin": "aeio", "cyrillic": "аеио"}


def _number(key: str, what: str, digits: int = 17) -> int:
    """A fixed number for a key and a purpose."""
    return int(hashlib.sha256(f"{key}/{what}".encode()).hexdigest(), 16) % 10 ** digits


def _word(seed: Column, syllables: int, script: str = "latin") -> Column:
    """A pronounceable word from a 64-bit hash, six bits a syllable."""
    table = [c + v for c in _CONSONANTS[script] for v in _VOWELS[script]]
    parts = [F.get(F.lit(table), F.shiftrightunsigned(seed, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
             for i in range(syllables)]
    return F.concat(*parts)


def _digits(text: Column, among: str = "0-9") -> Column:
    return F.regexp_replace(text, f"[^{among}]", "")


def _permuted(digits: Column, key: str) -> Column:
    """Another number of as many digits (up to 18); different ones stay
    different, as the factor is prime to every power of ten."""
    size = F.length(digits)
    for step in ("first", "second"):
        factor = _number(key, f"{step} factor", 16) * 10 + 7
        value = digits.cast("decimal(19,0)") * F.expr(f"{factor}BD") + F.expr(
            f"{_number(key, f'{step} shift')}BD")
        digits = F.reverse(F.right(F.lpad(value.cast("string"), 40, "0"), size))
    return digits


def _refilled(text: Column, digits: Column, among: str = "0-9") -> Column:
    """``text`` with its digits replaced in order, separators kept."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike(f"^[{among}]$"), F.substr(
            digits, F.length(_digits(F.substr(text, F.lit(1), i), among)) + 1, F.lit(1))).otherwise(c)), "")


def _other_address(text: Column, key: str) -> Column:
    """A permutation of the 32-bit network addresses."""
    parts = [F.get(F.split(text, r"\."), i).cast("long") for i in range(4)]
    value = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    for step in ("first", "second"):
        factor = _number(key, f"{step} address") % (1 << 30) | 1
        value = (value * factor + _number(key, f"{step} offset", 9)) % (1 << 32)
        value = (value % (1 << 16)) * (1 << 16) + F.shiftright(value, 16)
    return F.concat_ws(".", *(F.shiftright(value, 8 * k).bitwiseAND(F.lit(255)).cast("string")
                              for k in (3, 2, 1, 0)))


def _other_long_address(text: Column, key: str) -> Column:
    """A permutation of the hexadecimal digits, eight at a time, so that addresses
    of one network stay together."""
    digits, among = F.lower(_digits(text, "0-9a-fA-F")), "0-9a-fA-F"
    parts = []
    for i in range(4):
        part = F.substr(digits, F.lit(8 * i + 1), F.lit(8))
        size, other = F.length(part), part
        for step in ("first", "second"):
            factor = _number(key, f"{step} network {i}") % (1 << 30) | 1
            value = (F.conv(other, 16, 10).cast("long") * factor
                     + _number(key, f"{step} host {i}", 9)) % F.pow(F.lit(16.0), size).cast("long")
            other = F.reverse(F.right(F.lpad(F.lower(F.hex(value)), 16, "0"), size))
        parts.append(F.when(size > 0, other).otherwise(""))
    return _refilled(text, _cased(F.concat(*parts), text), among)


def _other_secret(text: Column, key: str) -> Column:
    drawn = F.concat(*(F.sha2(F.concat(F.lit(f"{key}/{i}/"), text), 256) for i in range(4)))
    drawn = F.substr(drawn, F.lit(1), F.length(text))
    return F.when(text == F.upper(text), F.upper(drawn)).otherwise(drawn)


def _names(person: Column) -> Column:
    """The words of a titled name, without the title."""
    return F.split(F.regexp_replace(person, f"^{_TITLED}", ""), " ")


def _core(name: Column) -> Column:
    """A name without the ending of a possessive."""
    return F.regexp_replace(name, "'[sS]?$", "")


def _cased(word: Column, like: Column) -> Column:
    return F.when(like == F.upper(like), F.upper(word)).otherwise(word)


def _other_person(text: Column, key: str, syllables: int) -> Column:
    """The same title before other names; all but the last name show the gender
    that the title tells.  Initials stay."""
    title = F.regexp_extract(text, f"^{_TITLED}", 0)
    names = _names(text)
    female, male = (title.rlike(rf"(?:^| )(?:{'|'.join(TITLES[g])})\.? ") for g in "fm")
    cyrillic = text.rlike(r"\p{IsCyrillic}$")

    def other(name: Column, i: Column) -> Column:
        core = _core(name)
        seed = F.xxhash64(F.lit(f"{key}/name"), F.lower(core))
        given = i < F.size(names) - 1
        ending = F.when(~given, "").when(female, F.when(cyrillic, "на").otherwise("na")).when(
            male, F.when(cyrillic, "н").otherwise("n")).otherwise("")
        word = F.initcap(F.concat(F.when(cyrillic, _word(seed, syllables, "cyrillic")).otherwise(
            _word(seed, syllables)), ending))
        return F.when(name.endswith("."), name).otherwise(
            F.concat(_cased(word, core), F.substr(name, F.length(core) + 1)))
    return F.concat(title, F.array_join(F.transform(names, other), " "))


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(f"^(?:{PERSON})$"), "person")
            .when(entity.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(entity.rlike(f"^(?:{LONG_ADDRESS})$"), "long address")
            .when(entity.rlike(f"^(?:{ACCOUNT})$"), "account")
            .when(entity.rlike(f"^(?:{CARD})$"), "card")
            .when(entity.rlike(f"^(?:{SOCIAL_SECURITY})$"), "card")
            .when(entity.rlike(f"^(?:{PHONE})$"), "phone").otherwise("secret"))


def _identity(entity: Column) -> Column:
    """What all spellings of one entity share."""
    return F.when(_kind(entity).isin("card", "account"), _digits(entity)).when(
        _kind(entity) == "phone", F.right(_digits(entity), F.lit(10))).otherwise(F.lower(entity))


def surrogate(entity: Column, key: str, draw: int = 0) -> Column:
    """The replacement of an entity under ``key``.

    Every further ``draw`` changes all surrogates and makes words longer.
    """
    key = f"{key}/{draw}"
    syllables = min(10, 4 + draw)
    kind, digits = _kind(entity), _digits(entity)
    mail = F.lower(entity)
    local = _word(F.xxhash64(F.lit(f"{key}/mail"), mail), min(10, syllables + 4))
    domain = _word(F.xxhash64(F.lit(f"{key}/domain"), F.substring_index(mail, "@", -1)), syllables)
    number = F.right(digits, F.lit(10))
    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - F.length(number)),
                     _permuted(number, f"{key}/phone"))
    account = F.concat(_permuted(F.left(digits, F.lit(10)), f"{key}/account"),
                       _permuted(F.substr(digits, F.lit(11)), f"{key}/account"))
    return (F.when(kind == "email", F.concat(local, F.lit("@"), domain, F.lit(".example.com")))
            .when(kind == "person", _other_person(entity, key, syllables))
            .when(kind == "address", _other_address(entity, key))
            .when(kind == "long address", _other_long_address(entity, key))
            .when(kind == "account", _refilled(entity, account))
            .when(kind == "card", _refilled(entity, _permuted(digits, f"{key}/card")))
            .when(kind == "phone", _refilled(entity, phone))
            .otherwise(_other_secret(entity, key)))


def _entities(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def _known_names(found: Column, new: Column) -> Column:
    """Name words of the titled persons of a text, in lower case, with their surrogates."""
    pairs = F.flatten(F.zip_with(found, new, lambda e, s: F.when(
        e.rlike(f"^(?:{PERSON})$"), F.zip_with(_names(e), _names(s), lambda a, b: F.struct(
            F.lower(_core(a)).alias("name"), F.initcap(_core(b)).alias("other")))).otherwise(
        F.array().cast("array<struct<name:string,other:string>>"))))
    return F.filter(pairs, lambda p: ~p["name"].endswith(".") & ~p["name"].isin(NO_NAMES))


def _untitled(gap: Column, known: Column) -> Column:
    """``gap`` with known names replaced."""
    word = rf"(?<!\p{{L}}){NAME}"

    def other(name: Column) -> Column:
        core = _core(name)
        at = F.array_position(known["name"], F.lower(core)).cast("int")
        return F.coalesce(F.concat(_cased(F.get(known["other"], at - 1), core),
                                   F.substr(name, F.length(core) + 1)), name)
    names = F.transform(F.regexp_extract_all(gap, F.lit(word), F.lit(0)), other)
    return F.array_join(F.flatten(F.zip_with(F.split(gap, word, -1), names, lambda rest, name: F.array(
        rest, F.coalesce(name, F.lit(""))))), "")


def _count_known(gap: Column, known: Column) -> Column:
    names = F.regexp_extract_all(gap, F.lit(rf"(?<!\p{{L}}){NAME}"), F.lit(0))
    return F.size(F.filter(names, lambda n: F.array_contains(known["name"], F.lower(_core(n)))))


def _collisions(entities: DataFrame, key: str, draw: int) -> bool:
    """Whether two entities share a surrogate or one is its own."""
    pairs = entities.select(_identity(F.col("entity")).alias("identity"),
                            surrogate(F.col("entity"), key, draw).alias("s"))
    pairs = pairs.select("identity", _identity(F.col("s")).alias("s"))
    return not (pairs.groupBy("s").agg(F.min("identity").alias("a"), F.max("identity").alias("b"))
                .filter("a != b or a = s").isEmpty())


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` with surrogates and add ``n_replaced``.

    All other columns stay; one named ``n_replaced`` is replaced.  Null texts
    stay null.  ``key`` decides the surrogates: equal entities have equal ones
    in every run with the same key, as long as no new collision forces another
    draw.
    """
    entities = written(docs.select(F.explode(_entities(F.col("text"))).alias("entity")).distinct(),
                       "entities")
    draw = 0
    while _collisions(entities, key, draw):
        draw += 1
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(*(F.col(f"`{c}`") for c in columns), _entities(F.col("text")).alias("__found"))
    found = found.withColumn("__new", F.transform("__found", lambda e: surrogate(e, key, draw)))
    found = found.withColumn("__known", _known_names(F.col("__found"), F.col("__new")))
    found = found.withColumn("__gaps", F.when(F.size("__found") > 0, F.split("text", PATTERN, -1)))
    known, named = F.col("__known"), F.size("__known") > 0
    gaps = F.when(named, F.transform("__gaps", lambda g: _untitled(g, known))).otherwise(F.col("__gaps"))
    joined = F.array_join(F.flatten(F.zip_with(gaps, "__new", lambda gap, e: F.array(
        gap, F.coalesce(e, F.lit(""))))), "")
    text = F.when(F.size("__found") > 0, joined).otherwise(F.col("text"))
    again = F.when(named, F.aggregate("__gaps", F.lit(0), lambda n, g: n + _count_known(g, known)))
    return found.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in columns),
                        (F.greatest(F.size("__found"), F.lit(0)) + F.coalesce(again, F.lit(0)))
                        .alias("n_replaced"))
