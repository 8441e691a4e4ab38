"""Replace personal data by stand-ins of the same kind, with DataFrame functions only.

E-mail and street addresses, phone, account, card and social security numbers, IP addresses, access
keys, passwords and names are found by one pattern.  A keyed hash of the value picks the stand-in,
so a value has the same one in every document.  Numbers keep their grouping and check digits, names
their title, gender and script.  Every word of a name has a stand-in of its own, so a family keeps
one name whoever is meant, with or without title and given name.  Before any text changes, the
stand-ins of all values are compared with each other and with every real value found; a value whose
stand-in clashes gets another one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import saved

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
CARD = r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d-])"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ -]?)?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ -]\d{2,4}){2,4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
KEY = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})(?![A-Za-z0-9])"
# Keys and addresses after such a name keep their own kind.  A bare word after a colon and a space is prose ("the secret: nobody knows").
PASSWORD = (r"(?<![A-Za-z])(?i:password|passwd|secret|token|api_key)[\"']?[ \t]*(?:=[ \t]*|:(?:[ \t]+(?!\p{L}+[.!?)]*(?:[\s,;]|$)))?)[\"']?"
            rf"(?!(?:{KEY}|{EMAIL})(?:[\s\"',;]|$))[^\s\"',;]{{6,}}")
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?(?=[A-Z0-9]*\d)[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?![A-Za-z0-9])"
IPV6 = (r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
PROPER = r"\p{Lu}\p{Ll}+"
# Street addresses in English, French, German and Spanish: what stands before the street's own name, the name, and what follows.
STREETS = [
    rf"(\d{{1,5}} )({PROPER}(?: {PROPER}){{0,2}})( (?:Street|Avenue|Road|Lane|Drive|Boulevard|Court|Square)(?!\p{{L}}))",
    rf"(\d{{1,5}},? (?:rue|avenue|boulevard|place|allée) (?:(?:de|du|des|la|le|les) ){{0,2}})({PROPER})()(?!\p{{L}})",
    r"()(\p{Lu}\p{Ll}{2,}?)((?:straße|strasse|gasse|allee) \d{1,4})(?!\d)",
    rf"((?:Calle|Avenida|Plaza) (?:(?:de|del|la|las|los) ){{0,2}})({PROPER})(,? \d{{1,4}})(?!\d)",
]
STREET = r"(?<![\p{L}\d])(?:" + "|".join(STREETS) + ")"
MALE = r"Mr\.?|Herr|Señor|Monsieur|г-н"
FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Señora|Madame|г-жа"
# Given names by which a person is recognised without a title.
KNOWN_MALE = ["Adam", "Albert", "Alexander", "Andreas", "Antonio", "Bruno", "Carlos", "Charles", "Daniel", "David", "Edward", "Felix", "François",
              "George", "Hans", "Henri", "Hugo", "James", "Javier", "Johann", "John", "José", "Juan", "Leon", "Louis", "Manuel", "Martin",
              "Matthew", "Michael", "Miguel", "Oscar", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard", "Robert", "Simon", "Stefan",
              "Thomas", "William", "Антон", "Борис", "Иван", "Максим", "Павел"]
KNOWN_FEMALE = ["Alma", "Anna", "Barbara", "Camille", "Carmen", "Catherine", "Clara", "Diana", "Elena", "Elizabeth", "Emma", "Eva", "Hannah",
                "Helena", "Ingrid", "Isabel", "Jennifer", "Julia", "Karin", "Laura", "Lucía", "Margaret", "María", "Marie", "Marta", "Mary",
                "Monika", "Nora", "Olivia", "Patricia", "Sarah", "Sofia", "Sophie", "Susanne", "Анна", "Вера", "Ирина", "Мария", "Ольга"]
WORDS = rf"{PROPER}(?:-{PROPER})*"
NAME = (rf"(?<!\p{{L}})(?:(?:{FEMALE}|{MALE}) {WORDS}(?: {WORDS})?|(?:{'|'.join(KNOWN_FEMALE + KNOWN_MALE)})(?:-{PROPER})? {WORDS})(?!\p{{L}})")
# Most characters stand inside a word, where only an entity that starts with a digit or sign can begin.
# The card pattern's back-reference needs the first group, so it leads.
_FROM_DIGITS = "|".join((CARD, EMAIL, IP, SSN, PHONE, KEY, IPV6, STREET))
_FROM_WORDS = "|".join((rf"(?=[PpSsTtAa]){PASSWORD}", EMAIL, rf"(?=[A-Fa-f])(?:{KEY}|{IPV6})", rf"(?=[\p{{Lu}}г])(?:{IBAN}|{STREET}|{NAME})"))
ANY = rf"(?=[\d+(])(?:{_FROM_DIGITS})|(?<![A-Za-z])(?:{_FROM_WORDS})"

GIVEN = {  # common given names by script and gender
    ("latin", "male"): ["Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Robert", "Simon"],
    ("latin", "female"): ["Alma", "Clara", "Diana", "Emma", "Helena", "Julia", "Laura", "Marta", "Nora", "Sofia"],
    ("cyrillic", "male"): ["Антон", "Борис", "Иван", "Максим", "Павел"],
    ("cyrillic", "female"): ["Анна", "Вера", "Ирина", "Мария", "Ольга"],
}
SYLLABLES = {  # joined in threes to family names
    "latin": ["bal", "dor", "fen", "gar", "hol", "kam", "lin", "mar", "nor", "pel", "ros", "sal", "tor", "ver", "wen", "zan"],
    "cyrillic": ["бал", "вор", "дан", "зор", "кам", "лин", "мар", "нов", "пол", "рос", "сал", "тим", "фед", "хар", "чер", "юр"],
}


MARK = "\x1f"  # between a name's word and its kind


def _stream(value: Column, key: str, attempt: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the value and the attempt."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), value), 512)


def _number(stream: Column, at: Column | int, below: int) -> Column:
    """A whole number below ``below`` from four digits of the stream, starting at pair ``at``."""
    start = (F.lit(at) if isinstance(at, int) else at) % 60 * 2 + 1
    return F.conv(F.substring(stream, start, F.lit(4)), 16, 10).cast("int") % below


def _scramble(value: Column, stream: Column, digits: str = "0123456789", small: str = "abcdefghijklmnopqrstuvwxyz",
              large: str = "ABCDEFGHIJKLMNOPQRSTUVWXYZ") -> Column:
    """Each digit and ASCII letter replaced by one of its own kind; everything else stays."""
    def other(char: Column, at: Column) -> Column:
        pick = lambda choices: F.substring(F.lit(choices), _number(stream, at, len(choices)) + 1, F.lit(1))
        return (F.when(char.rlike("[0-9]"), pick(digits)).when(char.rlike("[a-z]"), pick(small))
                .when(char.rlike("[A-Z]"), pick(large)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _scramble_digits(value: Column, stream: Column) -> Column:
    """Each digit replaced by another from 1 on; everything else stays."""
    other = lambda char, at: F.when(char.rlike("[0-9]"), (1 + _number(stream, at, 9)).cast("string")).otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _card(value: Column, stream: Column) -> Column:
    """The first digit and the grouping stay; the last digit makes the check sum right."""
    body = F.concat(F.substring(value, 1, 1), _scramble(F.expr("substring(value, 2, length(value) - 2)"), stream))
    digits = F.split(F.regexp_replace(body, "[^0-9]", ""), "")

    def weighed(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    total = F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _account(value: Column, stream: Column) -> Column:
    """Country and grouping stay; the two check digits make the whole number right."""
    body = _scramble(F.expr("substring(value, 5)"), stream)
    country = F.substring(value, 1, 2)
    code = lambda char: F.when(char.rlike("[0-9]"), char).otherwise((F.ascii(char) - 55).cast("string"))
    digits = F.array_join(F.transform(F.split(F.concat(F.replace(body, F.lit(" ")), country, F.lit("00")), ""), code), "")
    rest = F.aggregate(F.transform(F.split(digits, ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0))), F.lit(0), lambda a, d: (a * 10 + d) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _word(kind: str, value: Column, stream: Column, attempt: Column) -> Column:
    """A stand-in for one word of a name, of the same script.

    It is longer with each attempt, so the supply never runs out: family names by a syllable, given
    names by a second one after a hyphen.
    """
    def made(script: str) -> Column:
        source = SYLLABLES[script] if kind == "family" else GIVEN[script, kind]
        count = attempt + (2 if kind == "family" else 0)
        parts = F.transform(F.sequence(F.lit(0), count), lambda i: F.element_at(F.lit(source), _number(stream, i * 2, len(source)) + 1))
        return F.initcap(F.array_join(parts, "")) if kind == "family" else F.array_join(parts, "-")
    return F.concat(F.lit(f"{kind}{MARK}"), F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin")))


def name_words(names: DataFrame) -> DataFrame:
    """The words of each name in ``value``: value, title, at, before (the sign in front) and word.

    ``word`` starts with its kind: family, female or male.  The title tells the gender, or else the given name.
    """
    value = F.col("value")
    title = F.regexp_extract(value, rf"^(?:{FEMALE}|{MALE}) ", 0)
    rest = F.expr("substring(value, length(title) + 1)")
    woman = F.when(F.col("title") != "", F.col("title").rlike(f"^(?:{FEMALE}) ")).otherwise(value.rlike(f"^(?:{'|'.join(KNOWN_FEMALE)})[ -]"))
    given = F.when(F.contains(rest, F.lit(" ")), F.size(F.split(F.substring_index(rest, " ", 1), "-"))).otherwise(0)
    kind = F.when(F.col("at") >= F.col("given"), "family").when(F.col("woman"), "female").otherwise("male")
    return (names.select("value", title.alias("title")).select("value", "title", woman.alias("woman"), given.alias("given"), F.concat(F.lit(" "), rest).alias("rest"))
                 .select("value", "title", "woman", "given", F.posexplode(F.regexp_extract_all("rest", F.lit(r"[ -]\p{L}+"), F.lit(0))).alias("at", "part"))
                 .select("value", "title", "at", F.when(F.col("at") > 0, F.substring("part", 1, 1)).otherwise("").alias("before"),
                         F.concat(kind, F.lit(MARK), F.expr("substring(part, 2)")).alias("word")))


def stand_in(key: str, attempt: Column) -> Column:
    """The stand-in of column ``value`` at the given attempt."""
    value = F.col("value")
    stream = _stream(value, key, attempt)
    mail = F.concat(_scramble(F.split(value, "@")[0], stream), F.lit("@m"), F.substring(stream, 101, 6), F.lit(".example.org"))
    # 240.0.0.0 and above is set aside and never assigned to anyone.
    address = F.concat_ws(".", 240 + _number(stream, 0, 15), *(_number(stream, i, 256) for i in (2, 4, 6)))
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?!\d))?", 0)
    phone = F.concat(country, _scramble(F.expr("substring(value, length(regexp_extract(value, '^([+][0-9]{1,3}(?![0-9]))?', 0)) + 1)"), stream, "23456789"))
    # Short numbers and passwords have few stand-ins of their own length; after the second attempt they grow too.
    more = F.substring(F.translate(stream, "abcdef01", "23456789"), F.lit(1), F.greatest(attempt - 1, F.lit(0)))
    secret = (F.when(value.rlike("^AKIA[0-9A-Z]{16}$"), F.concat(F.lit("AKIA"), _scramble(F.substring(value, 5, 16), stream)))
              .when(value.rlike("^[0-9A-Fa-f]+$"), _scramble(value, stream, small="abcdef", large="ABCDEF"))
              .otherwise(F.concat(F.regexp_extract(value, "^[^=:]*[=:]", 0), _scramble(F.regexp_extract(value, "^[^=:]*[=:](.*)", 1), stream), more)))
    # Numbers from 900 on are no social security numbers, and 2001:db8 is set aside for examples.
    security = F.concat(F.lit("9"), _scramble(F.expr("substring(value, 2)"), stream))
    groups = F.regexp_extract_all(stream, F.lit("[0-9a-f]{4}"), F.lit(0))
    long_address = F.concat(F.lit("2001:db8:"), F.when(value.contains("::"), F.concat(F.lit(":"), F.array_join(F.slice(groups, 1, 3), ":")))
                            .otherwise(F.array_join(F.slice(groups, 1, 6), ":")))
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    syllables = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(F.lit(SYLLABLES["latin"]), _number(stream, i * 2, 16) + 1))
    made = F.when(F.startswith(value, F.lit("family")), _word("family", value, stream, attempt))
    for kind in ("female", "male"):
        made = made.when(F.startswith(value, F.lit(kind)), _word(kind, value, stream, attempt))
    out = (F.when(F.contains(value, F.lit(MARK)), made).when(is_a(EMAIL), mail).when(is_a(CARD), _card(value, stream)).when(is_a(IP), address)
            .when(is_a(SSN), security).when(is_a(PHONE), F.concat(phone, more)).when(is_a(KEY), secret).when(is_a(IBAN), _account(value, stream))
            .when(is_a(IPV6), long_address))
    for street in STREETS:
        part = lambda i: F.regexp_extract(value, f"^{street}$", i)
        out = out.when(is_a(street), F.concat(_scramble_digits(part(1), stream), F.initcap(F.array_join(syllables, "")), _scramble_digits(part(3), stream)))
    return out.otherwise(secret)


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """A stand-in for each distinct ``value``: value, surrogate.

    No two values share one, and none is itself a value found in the texts.  The same holds for the
    words of names, of which names are put together again.
    """
    distinct = saved(found.select("value").distinct(), "values")
    is_name = F.col("value").rlike(f"^(?:{NAME})$")
    names = saved(name_words(distinct.filter(is_name)), "names")
    words = distinct.filter(~is_name).unionByName(names.select(F.col("word").alias("value")).distinct())
    values = saved(words.withColumn("attempt", F.lit(0)), "entities")
    while True:
        made = values.withColumn("surrogate", stand_in(key, F.col("attempt")))
        kept = made.groupBy("surrogate").agg(F.min("value").alias("value"))
        kept = kept.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        clashing = made.join(kept.select("value"), "value", "left_anti").select("value")
        if clashing.isEmpty():
            break
        again = clashing.withColumn("again", F.lit(1))
        values = saved(values.join(again, "value", "left").select(
            "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), "entities")
    made = saved(made.select("value", "surrogate"), "surrogates")
    part = F.struct("at", F.concat("before", F.substring_index("surrogate", MARK, -1)).alias("text"))
    whole = (names.join(made.withColumnRenamed("value", "word"), "word").groupBy("value", "title").agg(F.array_sort(F.collect_list(part)).alias("parts"))
                  .select("value", F.concat("title", F.array_join(F.col("parts.text"), "")).alias("surrogate")))
    return made.filter(~F.contains("value", F.lit(MARK))).unionByName(whole)


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    Texts that hold none, null and empty ones included, are unchanged.  ``key`` is a secret: the
    same key gives the same stand-ins in a later run unless new values clash.
    """
    text_key = F.concat(F.xxhash64("text").cast("string"), F.lit("/"), F.length("text").cast("string"))
    holds = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    found = saved(docs.filter(holds).select(text_key.alias("text_key"), F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("value")).distinct(), "found")
    table = found.join(surrogate_table(found, key), "value")
    by_text = saved(table.groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("stand_ins")), "stand-ins")
    between, matches = F.split("text", ANY, -1), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    text = F.array_join(F.flatten(F.zip_with(between, matches, lambda a, b: F.array(
        a, F.coalesce(F.try_element_at(F.col("earshot_stand_ins"), F.coalesce(b, F.lit(""))), F.lit(""))))), "")
    by_text = by_text.toDF("earshot_text_key", "earshot_stand_ins")
    changed = (docs.filter(holds).withColumn("earshot_text_key", text_key).join(by_text, "earshot_text_key")
               .select(*(text.alias(c) if c == "text" else F.col("`" + c.replace("`", "``") + "`") for c in docs.columns)))
    return reduce(DataFrame.unionAll, [docs.filter(~holds), changed])
