"""Replace personal data with keyed surrogates of the same kind and format.

Every entity gets one surrogate wherever it occurs, so references to the same
person or account stay linked; different entities get different surrogates. Persons
are found by their titles. Each of their names has a surrogate of its own, so
"Mr. Smith", "Mr John Smith" and a plain "Smith" in the same text stay one person.
Surrogates are drawn from a keyed hash: digits stay digits, letters keep their
case, script and number, punctuation stays in place, and a person's name keeps its
gender. A draw that another entity already has, or that is itself a real value of
the corpus, is repeated with the next attempt number. Only DataFrame functions
are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage

#: Titles that introduce a name, by the gender they tell; "" tells none.
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа"),
    "": ("Dr", "Prof"),
}
#: Given names and surnames for surrogates, by script and gender.
NAMES = {
    ("latin", "m"): ("Adam", "Boris", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karim", "Leon"),
    ("latin", "f"): ("Anna", "Berta", "Clara", "Diana", "Elena", "Fiona", "Greta", "Helen", "Irene", "Julia", "Karin", "Laura"),
    ("latin", "surname"): ("Abel", "Berger", "Costa", "Duval", "Ebner", "Fischer", "Garcia", "Hansen", "Ibsen", "Jansen",
                           "Keller", "Lopez", "Martin", "Novak", "Olsen", "Petit", "Quinn", "Rossi", "Silva", "Thorn"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим"),
    ("cyrillic", "f"): ("Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Ксения", "Лидия", "Мария", "Нина"),
    ("cyrillic", "surname"): ("Белых", "Бойко", "Грек", "Долгих", "Коваль", "Кравец", "Мельник", "Седых", "Ткач", "Черных"),
}
_ALL_TITLES = [t for group in TITLES.values() for t in group]
#: Any title; the look at the first letter saves trying each title at every letter of a text.
_TITLE = f"(?=[{''.join(sorted({t[0] for t in _ALL_TITLES}))}])(?:{'|'.join(_ALL_TITLES)})"
#: A capitalised word: Smith, McDonald, O'Brien, Smith-Jones, SMITH.
_NAME = r"\p{Lu}\p{L}*(?:['’]\p{Lu}\p{L}+|-\p{Lu}\p{L}+)*"
#: What secret keys start with. Parts after a separator count as one key if they hold a digit or a long run of letters.
_KEY = "(?:sk|ghp|xoxb|AKIA)"
_KEY_PARTS = r"[-_](?=[-_A-Za-z]*[0-9]|(?:[A-Za-z]+[-_]+)*[A-Za-z]{16})[0-9A-Za-z](?:[-_]*[0-9A-Za-z]){15,}"

#: What counts as personal data, in the order in which kinds are tried.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": (r"(?<![\p{L}\p{N}])(?:(?=[a-f]*[0-9])[0-9a-f]{32,}|(?=[A-F]*[0-9])[0-9A-F]{32,}|"
               rf"{_KEY}(?:[0-9A-Za-z]{{16,}}|{_KEY_PARTS}))(?![\p{{L}}\p{{N}}])"),
    "ip": r"(?<![\p{N}.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\p{N})",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?!\p{N})",
    "card": r"(?<!\p{N})(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?!\p{N})",
    "ssn": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
}
#: A title with one to three names, the last of them the surname.
PERSON = rf"(?<!\p{{L}}){_TITLE}\.? {_NAME}(?: {_NAME}){{0,2}}"
ENTITY = "|".join(PATTERNS.values()).replace(r"([ -])", r"(?<gap>[ -])").replace(r"\1", r"\k<gap>")
#: In texts with persons every capitalised word may name one of them.
ENTITY_OR_NAME = rf"{ENTITY}|(?<!\p{{L}}){_NAME}"
#: Texts without a match of this hold no entity; it is much cheaper to try.
MAY_HOLD = rf"[0-9@]|{_TITLE}\.? |{_KEY}[-_A-Za-z]{{16}}"
DIGIT_KINDS = ("phone", "card", "ssn")
NAME_KINDS = ("surname", "givenm", "givenf", "given")
KEY_SETTING = "spark.fareflow.surrogate.key"
#: Reserved names, which belong to nobody, for the domain of e-mail surrogates.
DOMAINS = ("example.com", "example.net", "example.org")


def _none() -> Column:
    return F.array().cast("array<string>")


def entities(text: Column) -> Column:
    """All possible entities of a text in order, but for names; none for null."""
    return F.when(text.rlike(MAY_HOLD), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(_none())


def _kind(entity: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(entity: Column) -> Column:
    """kind:value, equal for all spellings of one entity (case, and for numbers the spacing).

    Null for what only looks like one: a capitalised word, or a long number whose check digit is wrong.
    """
    kind = _kind(entity)
    digits = F.regexp_replace(entity, r"\D", "")
    value = (F.when(kind == "card", F.when(F.call_function("luhn_check", digits), digits)).when(kind.isin(*DIGIT_KINDS), digits)
             .when(kind == "iban", F.regexp_replace(entity, " ", "")).otherwise(F.lower(entity)))
    return F.when(kind != "name", F.concat(kind, F.lit(":"), value))


def name_parts(text: Column) -> Column:
    """Canonical given names, marked with the gender that the title tells, and surnames of the persons in a text."""
    def parts(mention: Column) -> Column:
        gender = F.lit("")
        for g in ("m", "f"):
            gender = F.when(mention.rlike(rf"^(?:{'|'.join(TITLES[g])})\.? "), g).otherwise(gender)
        names = F.split(F.lower(F.regexp_replace(mention, rf"^{_TITLE}\.? ", "")), " ")
        given = F.transform(F.slice(names, F.lit(1), F.size(names) - 1), lambda n: F.concat(F.lit("given"), gender, F.lit(":"), n))
        return F.concat(given, F.array(F.concat(F.lit("surname:"), F.element_at(names, -1))))
    return F.flatten(F.transform(F.coalesce(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), _none()), parts))


def _number(seed: Column, salt, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, salt if isinstance(salt, Column) else F.lit(salt)), F.lit(below))


def _redrawn(value: Column, seed: Column, hex_only: bool = False) -> Column:
    """value with each digit and letter drawn anew; other characters stay."""
    def char(c: Column, i: Column) -> Column:
        cyrillic = c.rlike(r"\p{IsCyrillic}")
        letter = (F.substring(F.lit("abcdef"), (_number(seed, i, 6) + 1).cast("int"), F.lit(1)) if hex_only else
                  F.when(cyrillic, F.substring(F.lit("абвгдеиклмнопрстуя"), (_number(seed, i, 18) + 1).cast("int"), F.lit(1)))
                  .otherwise(F.char((_number(seed, i, 26) + 97).cast("int"))))
        return (F.when(c.rlike(r"\p{N}"), _number(seed, i, 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), char), "")


def _pick(options: tuple[str, ...], seed: Column, salt: str) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in options]), (_number(seed, salt, len(options)) + 1).cast("int"))


def _name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """A name of the same script and gender; later attempts add a letter each."""
    cyrillic = value.rlike(r"^\p{IsCyrillic}")

    def pick(part: str) -> Column:
        return F.when(cyrillic, _pick(NAMES["cyrillic", part], seed, part)).otherwise(_pick(NAMES["latin", part], seed, part))
    gender = F.when(kind == "given", F.when(_number(seed, "gender", 2) == 0, "m").otherwise("f")).otherwise(F.substring(kind, -1, 1))
    name = F.when(kind == "surname", pick("surname")).when(gender == "m", pick("m")).otherwise(pick("f"))
    letters = F.when(cyrillic, F.lit("абвгдеиклмнопрстуя")).otherwise(F.lit("abcdefghiklmnoprstuy"))
    more = F.transform(F.filter(F.sequence(F.lit(0), attempt), lambda i: i > 0),
                       lambda i: F.substring(letters, (_number(seed, i, 18) + 1).cast("int"), F.lit(1)))
    return F.concat(name, F.array_join(more, ""))


def _draw(canon: Column, attempt: Column, key: str) -> Column:
    """The surrogate's value for a canonical entity at an attempt."""
    kind, value = F.substring_index(canon, ":", 1), F.regexp_replace(canon, "^[a-z]+:", "")
    seed = F.sha2(F.concat_ws("|", F.lit(key), canon, attempt), 256)
    longer = F.when(attempt > 2, _number(seed, "more", 10_000_000).cast("string")).otherwise("")
    octets = F.concat_ws(".", *[(_number(seed, i, 254) + 1).cast("string") for i in range(4)])
    return (F.when(kind == "email", F.concat(_redrawn(F.substring_index(value, "@", 1), seed), longer, F.lit("@"),
                                             _pick(DOMAINS, seed, "domain")))
            .when(kind == "ip", octets).when(kind == "secret", _redrawn(value, seed, hex_only=True))
            .when(kind == "phone", F.concat(F.substring(value, 1, 1), _redrawn(F.substring(value, 2, 99), seed)))
            .when(kind == "iban", F.concat(F.substring(value, 1, 2), _redrawn(F.substring(value, 3, 99), seed)))
            .when(kind.isin(*NAME_KINDS), _name(kind, value, seed, attempt)).otherwise(_redrawn(value, seed)))


def surrogate_table(canons: DataFrame, key: str) -> DataFrame:
    """(canon, surrogate) for distinct canonical entities; no two entities share a surrogate.

    Of entities that draw the same value the smallest keeps it. A draw that is a
    real entity of the corpus is also repeated.
    """
    canons = stage(canons.where("canon is not null").distinct(), "entities")
    kind = F.substring_index("canon", ":", 1)
    real = canons.select(F.col("canon").alias("taken"))
    settled = None
    pending = canons.withColumn("attempt", F.lit(0))
    while True:
        drawn = pending.withColumn("surrogate", _draw(F.col("canon"), F.col("attempt"), key))
        drawn = drawn.withColumn("taken", F.concat(kind, F.lit(":"), F.lower("surrogate")))
        first = drawn.groupBy("taken").agg(F.min("canon").alias("owner"))
        known = real.select(F.lower("taken").alias("taken"))
        if settled is not None:
            known = known.unionByName(settled.select("taken"))
        judged = stage(drawn.join(first, "taken").join(known.distinct().withColumn("used", F.lit(True)), "taken", "left")
                       .withColumn("good", F.col("used").isNull() & (F.col("owner") == F.col("canon"))), "draws")
        good = judged.where("good").select("canon", "surrogate", "taken")
        settled = good if settled is None else settled.unionByName(good)
        pending = judged.where("not good").select("canon", (F.col("attempt") + 1).alias("attempt"))
        if pending.isEmpty():
            return settled.select("canon", "surrogate")


def _render(entity: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of this occurrence: number spacing, or upper case."""
    kind = _kind(entity)
    poured = F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s["out"], F.substring(surrogate, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))), lambda s: s["out"])
    spaced = F.when(entity.contains(" "), F.trim(F.regexp_replace(surrogate, "(.{4})", "$1 "))).otherwise(surrogate)
    return (F.when(kind.isin(*DIGIT_KINDS), poured).when(kind == "iban", spaced)
            .when((entity == F.upper(entity)) & (F.char_length(entity) > 1), F.upper(surrogate)).otherwise(surrogate))


def _surrogate(surrogates: Column, entity: Column) -> Column:
    """What a document's surrogates hold for an entity; null for a word that names none of its persons."""
    names = [F.element_at(surrogates, F.concat(F.lit(f"{kind}:"), F.lower(entity))) for kind in NAME_KINDS]
    return F.coalesce(F.element_at(surrogates, canonical(entity)), F.when(entity.rlike(rf"^{_NAME}$"), F.coalesce(*names)))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Documents as (row, text, n_replaced): the input row, the text without personal data, the entities replaced.

    docs needs doc_id and text. A null text stays null, an empty one empty. Rows
    with equal or null ids are handled alike. key is the secret that surrogates
    depend on: the same key gives the same surrogates for the same corpus.
    """
    text = F.col("text")
    found = stage(docs.select("doc_id", F.concat(F.transform(entities(text), canonical), name_parts(text)).alias("found"))
                  .select("doc_id", F.explode("found").alias("canon")).where("canon is not null").distinct(), "found")
    table = surrogate_table(found.select("canon"), key)
    by_doc = (found.join(table, "canon").groupBy(F.col("doc_id").alias("found_id"))
              .agg(F.map_from_entries(F.collect_list(F.struct("canon", "surrogate"))).alias("surrogates")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(
        by_doc, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    some = F.col("surrogates").isNotNull()
    named = F.exists(F.map_keys("surrogates"), lambda k: F.substring_index(k, ":", 1).isin(*NAME_KINDS))
    pieces = F.when(named, F.split("text", ENTITY_OR_NAME, -1)).otherwise(F.split("text", ENTITY, -1))
    rows = rows.withColumn("entities", F.when(named, F.regexp_extract_all(text, F.lit(ENTITY_OR_NAME), F.lit(0))).when(some, entities(text)))
    rows = rows.withColumn("drawn", F.transform("entities", lambda e: _surrogate(F.col("surrogates"), e)))
    inserted = F.concat(F.zip_with("entities", "drawn", lambda e, s: F.when(s.isNull(), e).otherwise(_render(e, s))), F.array(F.lit("")))
    rebuilt = F.array_join(F.flatten(F.zip_with(pieces, inserted, lambda p, e: F.array(p, e))), "")
    return rows.select(
        "row", F.when(some, rebuilt).otherwise(text).alias("text"),
        F.when(some, F.size(F.filter("drawn", lambda s: s.isNotNull()))).otherwise(0).cast("long").alias("n_replaced"))


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with their columns, text replaced; n_chars, where there is one, follows the text."""
    replaced = replace_entities(docs, key)
    columns = [F.col("text") if c == "text" else
               F.when(F.col("n_replaced") > 0, F.char_length("text")).otherwise(F.col("row")[c]).cast(t).alias(c)
               if c == "n_chars" else F.col("row")[c].alias(c) for c, t in docs.dtypes]
    return replaced.select(*columns)


def configured_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from the session's spark.fareflow.surrogate.key.

    Where none is set, the session gets a random one, so that nobody can compute the surrogates again.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def run_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many entities it held."""
    return replace_entities(read_table(spark, data_dir, "documents"), configured_key(spark)).select("row.doc_id", "text", "n_replaced")
