"""Personal data replaced by surrogates of the same type.

E-mail addresses, phone, card, account and social security numbers, IP
addresses and personal names are found by pattern. Each gets a replacement drawn
by a keyed hash: the same person keeps one surrogate in all documents, however
it is punctuated or capitalised, and the key decides which. Surrogates keep the
format (separators, country and card prefix, valid check digits, letter case),
given names keep gender and script, surnames keep script.

A person is a given name of a broad table, or what follows a title, with all
capitalised words after it; a capitalised noun or heading right behind a name
therefore goes with it. A given name alone is replaced only where the same text
also has it with a title or surname: alone it may be any word that starts a
sentence. Not found are names without a title whose given name
isn't in the table, surnames that stand alone or before the given name, surnames
on the next line, names in small letters, and given names that are common words
too (Grace, Will) where no capitalised word follows.

Two entities must not become one. All surrogates are therefore compared with
each other and with all originals, and whichever clashes is drawn again until
nothing does. Only those few redrawn entities need a join with the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.given_names import COMMON_WORDS, GIVEN_NAMES

#: Titles that a name follows; they stay as they are.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Doctor", "Prof", "Professor", "Sir", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mademoiselle", "Mlle", "Señor", "Señora", "Señorita", "Sr", "Sra", "Srta", "Господин", "Госпожа"]
#: Initials are replaced within their script.
INITIALS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")
#: Draws within an entity's own format.
ATTEMPTS = 8
#: What surnames are made of, by script.
SYLLABLES = {
    "latin": ["bar", "ben", "bor", "cal", "dan", "del", "dor", "fal", "fen", "gar", "hal", "har", "jor", "kel", "kor", "lan", "lem", "lor", "mar", "mer", "mor", "nal", "nor", "pel", "ral", "ren", "sal", "sor", "tal", "ter", "val", "wen"],
    "cyrillic": ["бар", "бел", "вор", "гал", "дан", "дор", "жар", "зел", "кар", "кор", "лав", "мар", "мел", "нар", "пел", "тур"],
}


def _any_of(words: set[str]) -> str:
    """A pattern of all ``words`` that branches by letter, so few are tried at any place."""
    if words == {""}:
        return ""
    rest = {}
    for word in words:
        rest.setdefault(word[:1], set()).add(word[1:])
    return f"(?:{'|'.join(first + _any_of(rest[first]) for first in sorted(rest, reverse=True))})"


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: A local part has 64 characters at most, a domain 127 labels.
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]+\.){1,126}\p{L}{2,}"
IP = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)"
_HEX = r"[\dA-Fa-f]{1,4}"
#: Addresses in use start with 2, 3 or f, or are IPv4 addresses in disguise; "::1", "[::2]" and names in code are none.
IPV6 = (rf"(?:(?=[A-Fa-f:]*\d)[23Ff][\dA-Fa-f]{{3}}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{5}}:{IP}|(?::{_HEX}){{0,6}}::(?:(?:{_HEX}:){{0,5}}{IP}|{_HEX}(?::{_HEX}){{0,6}})?)"
        rf"|::[Ff]{{4}}:{IP})(?!:?\w|\.\d)")
#: Cards of 13 to 19 digits, among them those printed 4-6-5 or 4-6-4, and the 16-digit ones that start with 2.
CARD = r"(?:[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|3\d{3}[ -]\d{6}[ -]\d{4,5}|2[2-7]\d{2}(?:[ -]?\d{4}){3})"
#: National phone numbers. In order: pairs after a zero (France), an area code with a zero (Germany, Britain), nine digits from 6 to 9 on (Spain), 3-3-4 (America).
NATIONAL = (r"(?:0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4}|\d{8,10})|\(?0[1-9]\d{1,4}\)?(?:[ .-]|\x20?/\x20?)(?:\d{5,9}|\d{3,4}[ -]\d{3,5}|\d{2,4}(?:[ -]\d{2,5}){2,3})"
            r"|(?<!\d\x20)(?:[6-9]\d{2}(?: \d{3} \d{3}|(?: \d{2}){3})|[89]\d \d{3} \d{2} \d{2})(?! \d{3}(?!\d))|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})")
#: In order: cards, social security numbers, phone numbers with a country code, and others.
NUMBERS = rf"(?:{CARD}|\d{{3}}-\d{{2}}-\d{{4}}|\+\d{{1,3}}(?:[ .-]?\(?\d{{1,4}}\)?){{2,5}}|{NATIONAL})(?!\w|\.\d)"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_TITLE = rf"(?:{'|'.join(TITLES)})(?!\p{{L}})"
_PARTICLE = r"(?:(?:(?:von|van|de|zu)(?:\x20(?:der|den|dem|la|las|los))?|vom|zum|zur|del|della|di|da|dos|du|ter|ten|bin|ibn)\x20|d['’]|(?:al|el)-)"
# Repeated groups are possessive: others take a stack frame for every repeat, and a text may repeat them without end.
_PART = rf"(?!{_TITLE})\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]++)*+"
_NEXT = rf"(?:(?:\x20\p{{Lu}}\.)*+\x20{_PARTICLE}?{_PART})"
_CLEAR = {name for names in GIVEN_NAMES.values() for name in names} - COMMON_WORDS
#: What follows a title.
TITLED = rf"(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)}|M(?=\.))\.?\x20{_PARTICLE}?)(?:\p{{Lu}}\.\x20?)*+{_PART}{_NEXT}*+"
#: A given name and all that follows it, or what follows a title.
NAMES = (rf"{_any_of(_CLEAR)}(?![\p{{L}}\p{{M}}])(?:-{_PART})?{_NEXT}*+|{_any_of(COMMON_WORDS | {name.upper() for name in _CLEAR})}(?![\p{{L}}\p{{M}}])(?:-{_PART})?{_NEXT}++"
         rf"|{TITLED}")
#: What is replaced by itself: a number or address as a whole, of a person each name and initial.
PIECE = r"^.*[\d@:].*$|\p{Lu}[\p{L}\p{M}]*"
#: One look at the character before and one at the first rule out most places of a text at once.
ENTITY = rf"(?<![\p{{L}}\p{{N}}_])(?:(?=[\dA-Fa-f]{{0,4}}:){IPV6}|(?=[\d+(])(?:{IP}|{NUMBERS})|{EMAIL}|(?=\p{{Lu}})(?:{ACCOUNT}|{NAMES}))"


def entities(text: Column) -> Column:
    """All entities of a text in order, as they are written."""
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def pieces(entity: Column) -> Column:
    """The parts of an entity that have surrogates of their own."""
    return F.regexp_extract_all(entity, F.lit(PIECE), F.lit(0))


def judged_entities(text: Column) -> Column:
    """All entities of a text in order: array of struct(entity, known). A name of one
    word is ``known`` if it has a title or surname anywhere in the text, others always are."""
    word = r"^[\p{L}\p{M}]+$"

    def judged(found: Column) -> Column:
        full = F.filter(found, lambda e: e.rlike(r"^\D*\s\D*$"))
        names = F.when(F.exists(found, lambda e: e.rlike(word)), F.flatten(F.transform(F.concat(full, F.regexp_extract_all(text, F.lit(rf"(?=\p{{Lu}}){TITLED}"), F.lit(0))), pieces)))
        return _let(F.transform(names, lambda name: F.lower(name)), lambda names: F.transform(
            found, lambda e: F.struct(e.alias("entity"), (~e.rlike(word) | F.array_contains(names, F.lower(e))).alias("known"))))

    return _let(entities(text), judged)


def _joined(between: Column, put: Column) -> Column:
    """The text that has ``put`` in the gaps of ``between``."""
    return F.array_join(F.zip_with(between, put, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def _all_groups(address: Column) -> Column:
    """An IPv6 address in small letters with "::" written out and without leading zeros."""
    groups = F.regexp_count(address, F.lit(r"[\dA-Fa-f.]+")) + F.when(address.contains("."), 1).otherwise(0)
    filled = F.replace(F.lower(address), F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - groups)))
    return F.regexp_replace(filled, r"^:|:$|(?<![\da-f])0+(?=[\da-f])", "")


def identity(entity: Column) -> Column:
    """What stays the same however an entity is written."""
    return F.when(entity.contains(":"), _all_groups(entity)).when(entity.contains("@") | entity.rlike(r"^[\d.]+$") & entity.contains("."), F.lower(entity)).when(
        entity.rlike(r"\d"), F.regexp_replace(entity, r"[^\dA-Z]", "")).otherwise(F.lower(entity))


def _let(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of(value)``, where the plan holds ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), of), F.lit(0))


def _draws(*parts: Column) -> Column:
    """128 hex digits that only the key's owner can foretell."""
    return F.sha2(F.concat_ws("\x1f", *parts), 512)


def _draw(draws: Column, i: Column, below: int) -> Column:
    """The ``i``-th random number under ``below``."""
    return (F.conv(F.substring(draws, 3 * (i % 42) + 1, F.lit(3)), 16, 10).cast("int") % below).cast("int")


def _redrawn(text: Column, draws: Column) -> Column:
    """Digits replaced by digits, and letters by Latin ones of their case."""
    digits, small = "0123456789", "abcdefghijklmnopqrstuvwxyz"

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), _draw(draws, i, len(letters)) + 1, F.lit(1))

    # Places count letters and digits only, so separators don't matter.
    place = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\p{N}"), pick(digits, place(i))).when(
        c.rlike(r"\p{Lu}"), pick(small.upper(), place(i))).when(c.rlike(r"\p{L}"), pick(small, place(i))).otherwise(c)), "")


def _luhn(digits: Column) -> Column:
    """The check sum modulo 10 of a card number; 0 if it is valid."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def _number(entity: Column, draws: Column) -> Column:
    prefix = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .(-])|\+\d|[A-Z]{2}|2\d{3}(?=(?:[ -]?\d){12}$)|3\d(?=(?:[ -]?\d){11,17}$)|[4-6](?=(?:[ -]?\d){12,18}$)|\(?0\d|[6-9](?=(?: ?\d){8}$))", 0)
    drawn = F.concat(prefix, _redrawn(F.substring(entity, F.length(prefix) + 1, F.length(entity)), draws))
    bare = F.regexp_replace(entity, r"[ -]", "")
    card = bare.rlike(r"^(?:[3-6]\d{12,18}|2\d{15})$") & (_luhn(F.when(bare.rlike(r"^\d+$"), bare)) == 0)
    body = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    check = (10 - _luhn(F.concat(F.regexp_replace(body, r"\D", ""), F.lit("0")))) % 10
    return F.when(card, F.concat(body, check.cast("string"))).otherwise(drawn)


def _surname(entity: Column, draws: Column, attempt: Column) -> Column:
    def made(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        return F.array_join(F.transform(F.sequence(F.lit(1), attempt + 4), lambda i: F.get(parts, _draw(draws, i, len(SYLLABLES[script])))), "")

    name = F.when(entity.rlike(r"^\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))
    return F.when(entity == F.upper(entity), F.upper(name)).otherwise(F.initcap(name))


def _given_names(key: str) -> dict[str, str]:
    """The surrogate of each given name and initial, by its small letters: the next
    one of its group in an order that the key sets."""
    chosen = {}
    for group in (*GIVEN_NAMES.values(), *INITIALS):
        order = sorted(group, key=lambda name: hashlib.sha256(f"{key}\x1f{name}".encode()).digest())
        chosen |= dict(zip(map(str.lower, order), order[1:] + order[:1]))
    return chosen


def _given_name(name: Column, key: str) -> Column:
    """The surrogate of a given name or initial in the case of ``name``; NULL for other words."""
    table = F.str_to_map(F.lit(",".join(map(":".join, _given_names(key).items()))), F.lit(","), F.lit(":"))
    return _let(F.try_element_at(table, F.lower(name)), lambda found: F.when(name == F.upper(name), F.upper(found)).otherwise(found))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one of an entity's ``pieces``; each attempt draws another one."""
    return _let(_draws(F.lit(key), identity(entity), attempt.cast("string")), lambda draws: _surrogate(entity, key, attempt, draws))


def _surrogate(entity: Column, key: str, attempt: Column, draws: Column) -> Column:
    local, domain = F.substring_index(entity, "@", 1), F.lower(F.substring_index(entity, "@", -1))
    host = F.regexp_extract(domain, r"^(.*)\.", 1)
    # Short names soon run out of free surrogates of their length, so later attempts are longer.
    email = F.concat(_redrawn(F.concat(local, F.repeat(F.lit("a"), attempt)), draws), F.lit("@"), _redrawn(host, _draws(F.lit(key), host)), F.lit("."), F.substring_index(domain, ".", -1))
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(draws, i, 254) + 1).cast("string")), ".")
    ipv6 = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(draws, 4 * i + 1, F.lit(4))), ":")
    # A format may have no free value left; then numbers grow, and addresses take the longer form.
    spent = F.floor(attempt / ATTEMPTS).cast("int")
    number = F.concat(_number(entity, draws), F.repeat(F.lit("0"), spent))
    return F.when(entity.contains("@"), email).when(entity.contains(":") | entity.rlike(rf"^{IP}$") & (spent > 0), ipv6).when(entity.rlike(rf"^{IP}$"), ip).when(entity.rlike(r"\d"), number).otherwise(
        F.coalesce(_given_name(entity, key), _surname(entity, draws, attempt)))


def redrawn_entities(found: DataFrame, key: str) -> DataFrame:
    """Columns (identity, attempt) of entities whose first surrogate clashes.

    ``found`` has a column ``entity`` of their pieces. An entity clashes if its surrogate is an
    original, or that of an entity which sorts before it. Given names only swap
    places within their group and can't clash.
    """
    state = found.select("entity").distinct().where(_given_name(F.col("entity"), key).isNull())
    state = stored(state.select("entity", identity(F.col("entity")).alias("identity"), F.lit(0).alias("attempt")), "surrogate_draws")
    originals = state.select(F.col("identity").alias("becomes")).distinct()
    while True:
        drawn = stored(state.select("identity", _let(surrogate(F.col("entity"), key, F.col("attempt")), identity).alias("becomes")).distinct(), "surrogate_checks")
        owners = drawn.groupBy("becomes").agg(F.min("identity").alias("owner"))
        shared = drawn.join(owners, "becomes").where("identity <> owner").select("identity")
        clashes = stored(shared.union(drawn.join(originals, "becomes", "left_semi").select("identity")).distinct(), "surrogate_clashes")
        if clashes.isEmpty():
            return state.where("attempt > 0").select("identity", "attempt").distinct()
        again = clashes.withColumnRenamed("identity", "clashing")
        state = stored(state.join(again, state["identity"] == again["clashing"], "left").select(
            "entity", "identity", (F.col("attempt") + F.col("clashing").isNotNull().cast("int")).alias("attempt")), "surrogate_draws")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, text, replaced) for every row of ``docs``.

    ``text`` has a surrogate in place of each entity, ``replaced`` counts them;
    a person's full name is one.
    Texts without personal data come back unchanged, NULL as NULL. Rows may
    share an id or lack one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(rows.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(F.filter(judged_entities(F.col("text")), lambda e: e["known"]), lambda e: pieces(e["entity"]))))).alias("entity")), "surrogate_entities")
    redrawn = redrawn_entities(found, key)
    found_rows = rows.withColumn("entities", judged_entities(F.col("text")))
    attempt = lambda entity: F.lit(0)
    if not redrawn.isEmpty():
        of = found.select("doc_id", identity(F.col("entity")).alias("identity")).distinct().join(redrawn, "identity")
        of = stored(of.groupBy(F.col("doc_id").alias("of")).agg(F.map_from_entries(F.collect_set(F.struct("identity", "attempt"))).alias("attempts")), "surrogate_attempts")
        found_rows = found_rows.join(of, F.col("doc_id").eqNullSafe(F.col("of")) & (F.size("entities") > 0), "left")
        attempt = lambda entity: F.coalesce(F.try_element_at("attempts", identity(entity)), F.lit(0))
    new = lambda entity: _joined(F.split(entity, PIECE, -1), F.transform(pieces(entity), lambda piece: surrogate(piece, key, attempt(piece))))
    put = F.transform("entities", lambda e: F.when(e["known"], new(e["entity"])).otherwise(e["entity"]))
    changed = _joined(F.split("text", ENTITY, -1), put)
    return found_rows.select("doc_id", F.when(F.size("entities") > 0, changed).otherwise(F.col("text")).alias("text"), F.greatest(F.size(F.filter("entities", lambda e: e["known"])), F.lit(0)).alias("replaced"))
