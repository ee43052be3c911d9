"""Replace personal data in texts by keyed surrogates of the same kind and format.

E-mail addresses, phone and card numbers, IPv4 addresses and titled names are found by
pattern.  Further mentions of a titled name in the same text are found without the title.  The
surrogate depends only on the key and the entity, so an entity gets the same one wherever it occurs.  Numbers are permuted within their digits, which cannot make two
entities equal; generated letters could, so they are checked over the whole corpus and made
longer until all are distinct.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.sources.tables import read_table

KEY = "surrogates-1"  # callers with real data pass a secret of their own
SYLLABLES = 5

_EMAIL = r"(?<![\p{L}\p{N}_%+-])[\p{L}\p{N}._%+-]++@(?:(?!\.\.)[\p{L}\p{N}.-])+\.\p{L}{2,}"
_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
_CARD = r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])"
# Country codes have one to three digits; these are the shorter ones.
_COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d)"
_PHONE = (
    r"\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?![\p{L}\d])"
    r"|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?![\p{L}\d])"
    r"|(?<![\p{L}\d])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\p{L}\d])"
)
_MALE = r"Mr|Sir|Herrn?|Señor|Monsieur|Г-н|Господин|Κύριος"
_FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Señorita|Madame|Mme|Г-жа|Госпожа|Κυρία"
_NEUTRAL = r"Dr|Doctor|Prof|Professor"
_TITLE = f"{_FEMALE}|{_MALE}|{_NEUTRAL}"
# Capitalised words that follow a title word without being names ("Miss You").
_NO_NAME = (
    "You|Me|Him|Her|Us|Them|It|We|He|She|They|My|Your|His|Our|Their|The|This|That|These|Those|An|And|Or|But|If|In|On|At|To|Of|For|Is|Was|Are"
)
# A capitalised word that is no title or pronoun, without an ending 's.
_NAME_WORD = rf"(?!(?:{_TITLE}|{_NO_NAME})(?!\p{{L}}))\p{{Lu}}(?:[\p{{L}}-]|['’](?=\p{{L}})(?!s(?!\p{{L}})))++"
_NAME = rf"(?<!\p{{L}})(?:{_TITLE})\.?[ ]{_NAME_WORD}(?:[ ]{_NAME_WORD})?"
ENTITY = f"{_EMAIL}|{_IP}|{_CARD}|{_PHONE}|{_NAME}"
# Consonants and vowels that stand for hexadecimal digits in generated words, by script.
_HEX = "0123456789abcdef"
SOUNDS = {
    r"\p{IsCyrillic}": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа"),
    r"\p{IsGreek}": ("βγδζθκλμνξπρστφχ", "αειοωαειοωαειοωα"),
    r"": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"),
}


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *parts), 256)


def _number(*parts: Column) -> Column:
    return F.conv(F.substring(_digest(*parts), 1, 14), 16, 10).cast("bigint")


def permuted_digits(digits: Column, key: Column) -> Column:
    """A keyed one-to-one replacement of a digit string by one of the same length (2 to 36)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    scale = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("decimal(38,0)")
    halves = F.struct(
        F.substr(digits, F.lit(1), half).cast("decimal(38,0)").alias("a"), F.substr(digits, half + 1).cast("decimal(38,0)").alias("b")
    )

    def mix(held: Column, step: Column) -> Column:
        plus = lambda x, other, n: ((x + _number(key, step, size, other)) % scale(n)).cast("decimal(38,0)")
        return F.when(
            step % 2 == 0, F.struct(plus(held["a"], held["b"], half).alias("a"), held["b"].alias("b"))
        ).otherwise(F.struct(held["a"].alias("a"), plus(held["b"], held["a"], size - half).alias("b")))

    pad = lambda x, n: F.lpad(x.cast("string"), n, "0")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(6)), halves, mix, lambda held: F.concat(pad(held["a"], half), pad(held["b"], size - half))
    )


def generated_word(word: Column, key: Column, syllables: int) -> Column:
    """A keyed pronounceable word in the script of ``word``, the same for any letter case."""
    digest = _digest(key, F.lower(word))

    def spell(sounds: tuple[str, str]) -> Column:
        pairs = [F.translate(F.substring(digest, 2 * n + 1 + k, 1), _HEX, sounds[k]) for n in range(syllables) for k in (0, 1)]
        return F.concat(*pairs)

    *special, (_, latin) = SOUNDS.items()
    spelled = spell(latin)
    for script, sounds in special:
        spelled = F.when(word.rlike(script), spell(sounds)).otherwise(spelled)
    return spelled


def _refill(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced, last by last, by those of ``digits``."""
    shift = F.length(digits) - F.length(F.regexp_replace(entity, r"\D", ""))
    place = lambda n: F.length(F.regexp_replace(F.substr(entity, F.lit(1), n + 1), r"\D", "")) + shift
    return F.array_join(
        F.transform(F.split(entity, ""), lambda c, n: F.when(c.rlike(r"^\d$") & (place(n) > 0), F.substr(digits, place(n), F.lit(1))).otherwise(c)), ""
    )


def surrogate(entity: Column, key: str, syllables: int = SYLLABLES) -> Column:
    """The surrogate of one entity found by ``ENTITY``.

    * An e-mail address gets a generated local part and a generated domain under ``example``.
    * A phone number keeps its punctuation and country code; the last ten digits change, so a
      number written with and without its country code stays one number.
    * A card number keeps its grouping and a right check digit; other numbers of that length stay as they are.
    * An IPv4 address becomes another one.
    * A name keeps its title; each part gets a word in its script, the given name with an ending
      that suits the title's gender, if it has one.
    """
    keyed = lambda kind: F.lit(f"{key}|{kind}")
    domain = F.substring_index(entity, "@", -1)
    email = F.concat(
        generated_word(F.lower(entity), keyed("email"), syllables), F.lit("@"), generated_word(domain, keyed("domain"), syllables), F.lit(".example.com")
    )
    digits = F.regexp_replace(entity, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(entity, _COUNTRY, ""), r"\D", "")
    phone = _refill(entity, permuted_digits(F.right(national, F.lit(10)), keyed("phone")))

    def weight(number: Column) -> Column:  # sum that a card's check digit completes, without that digit
        doubled = lambda c, n: F.when((F.length(number) - n) % 2 == 0, c * 2 - F.when(c > 4, 9).otherwise(0)).otherwise(c)
        each = F.transform(F.split(F.substr(number, F.lit(1), F.length(number) - 1), ""), lambda c, n: doubled(c.cast("int"), n))
        return F.aggregate(each, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))

    front = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new_front = permuted_digits(front, keyed("card"))
    check = F.pmod(F.right(digits, F.lit(1)).cast("int") + weight(digits) - weight(F.concat(new_front, F.lit("0"))), F.lit(10))
    is_card = (F.right(digits, F.lit(1)).cast("int") + weight(digits)) % 10 == 0
    card = F.when(is_card, _refill(entity, F.concat(new_front, check.cast("string")))).otherwise(entity)

    octets = F.transform(F.split(entity, r"\."), lambda x: x.cast("int"))

    def turn(held: Column, step: Column) -> Column:
        # One octet moves by a keyed amount that the other three decide, so no two addresses meet.
        others = F.concat_ws(".", F.transform(held, lambda x, n: F.when(n != step % 4, x.cast("string"))))
        return F.transform(held, lambda x, n: F.when(n == step % 4, ((x + _number(keyed("ip"), step, others)) % 256).cast("int")).otherwise(x))

    address = F.concat_ws(".", F.aggregate(F.sequence(F.lit(0), F.lit(7)), octets, turn).cast("array<string>"))

    words = F.split(entity, " ")
    title, given, family = (F.get(words, F.lit(n)) for n in range(3))
    ending = F.when(title.rlike(f"^(?:{_FEMALE})"), F.when(given.rlike(r"\p{IsCyrillic}"), "а").when(given.rlike(r"\p{IsGreek}"), "α").otherwise("a"))
    ending = F.coalesce(ending, F.when(given.rlike(r"\p{IsCyrillic}"), "н").when(given.rlike(r"\p{IsGreek}"), "ς").otherwise("n"))
    ending = F.when(title.rlike(rf"^(?:{_NEUTRAL})\.?$"), "").otherwise(ending)
    capital = lambda word: F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))
    new_word = lambda word: capital(generated_word(word, keyed("name"), syllables))
    name = F.when(family.isNull(), F.concat_ws(" ", title, new_word(given))).otherwise(
        F.concat_ws(" ", title, F.concat(new_word(given), ending), new_word(family))
    )

    return (
        F.when(entity.contains("@"), email)
        .when(entity.rlike(f"^(?:{_IP})$"), address)
        .when(entity.rlike(r"^\p{L}"), name)
        .when(entity.rlike(f"^(?:{_CARD})$") & ~entity.startswith("+"), card)
        .otherwise(phone)
    )


def may_hold_name(text: Column) -> Column:
    """A quick look that every text with a titled name passes."""
    return reduce(or_, [text.contains(title) for title in _TITLE.replace("Herrn?", "Herr").split("|")])


def may_hold_entity(text: Column) -> Column:
    """A quick look that every text with an entity passes: it holds a digit, an at sign or a title."""
    return text.rlike(r"[@\d]") | may_hold_name(text)


def entities_in(text: Column) -> Column:
    """All personal data in a text, in order."""
    return F.when(may_hold_entity(text), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))


def replace_mentions(part: Column, names: Column, key: str, syllables: int) -> Column:
    """``part`` with the given and family names of the titled ``names`` replaced as they are there."""
    words = lambda name: F.slice(F.split(name, " "), 2, 2)
    pairs = F.flatten(F.transform(names, lambda name: F.arrays_zip(words(name).alias("old"), words(surrogate(name, key, syllables)).alias("new"))))
    whole_word = lambda word: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), word, F.lit(r"(?![\p{L}\p{N}])"))
    return F.aggregate(pairs, part, lambda held, pair: F.regexp_replace(held, whole_word(pair["old"]), pair["new"]))


def distinct_length(docs: DataFrame, key: str, syllables: int = SYLLABLES) -> int:
    """Fewest syllables, from ``syllables`` on, that keep all entities of ``docs(text)`` apart."""
    # Letter case does not tell entities apart, nor does the punctuation of numbers.
    found = staged(docs.select(F.explode(entities_in(F.col("text"))).alias("entity")).distinct(), "entities")
    worded = found.where(F.col("entity").contains("@") | F.col("entity").rlike(r"^\p{L}"))
    while True:
        replaced = worded.select(F.lower("entity").alias("entity"), F.lower(surrogate(F.col("entity"), key, syllables)).alias("new"))
        clash = replaced.distinct().groupBy("new").count().where("count > 1")
        real = replaced.join(replaced.select(F.col("entity").alias("new")), "new", "left_semi")
        if clash.isEmpty() and real.isEmpty():
            return syllables
        syllables += 1


def replace_personal_data(docs: DataFrame, key: str = KEY) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows and columns stay as they are.

    Everything around the entities is kept to the letter.  Null and empty texts stay so.
    """
    text = F.col("text").cast("string")
    syllables = distinct_length(docs.select(text.alias("text")), key)
    new = F.transform(entities_in(text), lambda entity: surrogate(entity, key, syllables))
    names = F.regexp_extract_all(text, F.lit(_NAME), F.lit(0))
    between = F.split(text, ENTITY, -1)
    between = F.when(
        may_hold_name(text) & (F.size(names) > 0), F.transform(between, lambda part: replace_mentions(part, names, key, syllables))
    ).otherwise(between)
    whole = F.array_join(F.transform(F.arrays_zip(between.alias("kept"), new.alias("new")), lambda x: F.concat(x["kept"], F.coalesce(x["new"], F.lit("")))), "")
    return docs.withColumn("text", F.when(may_hold_entity(text), whole).otherwise(text))


def run_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_table(spark, folder, "documents"))
