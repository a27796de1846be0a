"""Replace personal data by surrogates that look alike and can't be traced back.

Each value is enciphered in its own format: digits become digits, letters letters, and
separators stay, under a secret key.  So the same value gets the same surrogate in all
documents (who is who stays clear), and different values of one format get different
ones.  Vowels stay vowels in names, a name's script and capitals stay, and so does its
last letter, which carries gender in many languages, as does the title before it.  Each
part of a name has a surrogate of its own, which also replaces it where the same document
names the person by that part alone.

What is left to chance is checked over the whole corpus: a surrogate may be somebody's
real value, or two formats may lead to one.  Such values are enciphered anew, with
another number mixed into the key, until all are distinct and none is real.  As a short
format may have no free surrogate left, they get longer after a few attempts.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.shared import documents, join_hot, staged

#: Values enciphered anew that each task may hold; more are joined to the texts that have them.
MOST_EXCEPTIONS = 500_000
#: Attempts with surrogates of one length; the next ones are a character longer.
ATTEMPTS_PER_LENGTH = 4

_TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Herrn|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|"
           "господин|госпожа|г-н|г-жа")
# A name's parts begin with anything but a small letter; small words may stand between them.
_SMALL = "".join(c for c in map(chr, range(1 << 16)) if c.islower())
_BIG = rf"[^\W\d_{_SMALL}]"
_WORD = rf"(?:[^\W\d_]|['’](?={_BIG}))+"
_INITIAL = rf"{_BIG}(?:\.|(?= {_BIG}))"
_LINKS = r"(?:(?:(?:von|van)(?: de[nrm])?|ter|de(?: l[aeo]s?)?|del|della|di|da|do|dos|du|y|e|bin|ibn) |al-|d['’])?"
_NOT_TITLE = rf"(?!(?:{_TITLES})\b)"
_NAME = (rf"{_LINKS}{_NOT_TITLE}(?:[^\W\d_a-zа-я]{_WORD}|{_INITIAL})"
         rf"(?:(?:[ -]|(?<=\.)){_LINKS}{_NOT_TITLE}(?:{_BIG}{_WORD}|{_INITIAL}))*")
# Kinds in the order in which they claim text.
# Before the @ an email has 64 characters at most, so long runs of letters take no longer than other text.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)[3-6](?:[ -]?\d){12,18}(?!\d)",
    "local phone": r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)",
    "social security": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]|\.\d)",
    "ipv6": r"(?<![\w:.])(?=[\dA-Fa-f:])(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{0,4}(?![\w:])",
    "name": rf"(?=[{''.join({t[0] for t in _TITLES.split('|')})}])(?:(?<=\s)|^)(?:(?:{_TITLES})\.? )+(?P<name>{_NAME})",
}
# A look at the next character spares most places the patterns that begin with a digit or its signs.
_EMAIL, *_NUMBERS, _IPV6, _TITLED = (f"({pattern})" for pattern in PATTERNS.values())
_FIND = re.compile(rf"{_EMAIL}|(?=[\d+(])(?:{'|'.join(_NUMBERS)})|{_IPV6}|{_TITLED}")
#: The kind of each group of _FIND; the part that is the name has none.
_KINDS = dict(zip([i for i in range(1, _FIND.groups + 1) if i != _FIND.groupindex["name"]], PATTERNS, strict=True))
_PART = re.compile(rf"[^\W\d_a-zа-я]{_WORD}|{_BIG}")
_MENTION = re.compile(rf"(?<![^\W\d_]){_BIG}{_WORD}")
#: From here on lie scripts that write the next word, or an ending, onto a name.
_JOINED = "\u2e80"

# Letters that take each other's place.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz")
_NAME_ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóú", "àèìòùâêîôû", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь",
                   "αειουηω", "βγδζθκλμνξπρστφχψ", "άέίόύήώ")


def _whole(kind: str, found: str) -> str:
    """One way to write a value that has several."""
    return str(ipaddress.IPv6Address(found)) if kind == "ipv6" else found


def _values(kind: str, found: str) -> set[str]:
    """What has a surrogate of its own: a name's parts in small letters, anything else as a whole."""
    return {part.lower() for part in _PART.findall(found) if len(part) > 1} if kind == "name" else {_whole(kind, found)}


def _is_ipv6(text: str) -> bool:
    """Whether it is an address, and not a time or a name in program code such as a::b."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len([x for x in text.split(":") if x]) > 2 or text[:4].lower() == "fe80"


def _mentions(text: str, start: int, end: int, known: set[str]) -> Iterator[tuple[int, int, str]]:
    """Where known parts of names stand by themselves."""
    for m in _MENTION.finditer(text, start, end):
        if m[0].lower() in known:
            yield *m.span(), "name"
        elif m[0] >= _JOINED:
            sizes, at = sorted({len(x) for x in known if x >= _JOINED}, reverse=True), m.start()
            while at < m.end():
                size = next((n for n in sizes if text[at:at + n] in known), 0)
                if size:
                    yield at, at + size, "name"
                at += size or 1


def find_personal(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each piece of personal data, in order."""
    found = []
    for m in _FIND.finditer(text):
        kind = _KINDS[m.lastindex]
        if kind != "ipv6" or _is_ipv6(m[0]):
            found.append((*(m.span("name") if kind == "name" else m.span()), kind))
    known = {x for a, b, kind in found if kind == "name" and not text[a:b].islower() for x in _values(kind, text[a:b])}
    last = 0
    for a, b, kind in found:
        if known:
            yield from _mentions(text, last, a, known)
        yield a, b, kind
        last = b
    if known:
        yield from _mentions(text, last, len(text), known)


def _enciphered(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below size: a Feistel network, repeated until it lands there."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while size > 1:
        left, right = number >> half, number & mask
        for step in range(8):
            digest = hashlib.blake2b(f"{tweak}:{step}:{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, left ^ (int.from_bytes(digest * (half // 256 + 1)) & mask)
        number = left << half | right
        if number < size:
            break
    return number


def _recoded(text: str, alphabets: tuple[str, ...], key: bytes, tweak: str) -> str:
    """The text with each character replaced within its alphabet, capitals kept."""
    own = [next((a for a in alphabets if c.lower() in a), "") for c in text]
    number, size = 0, 1
    for c, letters in zip(text, own, strict=True):
        if letters:
            number, size = number * len(letters) + letters.index(c.lower()), size * len(letters)
    number, out = _enciphered(number, size, key, f"{tweak}:{size}"), []
    for c, letters in zip(reversed(text), reversed(own), strict=True):
        if letters:
            number, at = divmod(number, len(letters))
            c = letters[at].upper() if c.isupper() else letters[at]
        out.append(c)
    return "".join(reversed(out))


#: Found once for each letter.  A plain dictionary goes to the executors along with the code.
_RELATED: dict[str, str] = {}


def _related(letter: str) -> str:
    """The letters like a small one among the 128 characters around it, which are of its script."""
    if letter not in _RELATED:
        first, kind = ord(letter) & ~127, unicodedata.category(letter)
        _RELATED[letter] = "".join(c for c in map(chr, range(first, first + 128))
                                   if c == letter or unicodedata.category(c) == kind and c.upper().lower() == c)
    return _RELATED[letter]


def _renamed(part: str, key: bytes, tweak: str, longer: int) -> str:
    """Another name for a part of one, with so many letters more."""
    cased = part[-1].lower() != part[-1].upper()
    body, end = (part[:-1], part[-1]) if cased else (part, "")
    others = [_related(c) for c in body.lower() if c.isalpha() and not any(c in a for a in _NAME_ALPHABETS)]
    more = next((c for c in body.lower() if any(c in a and len(a) > 1 for a in (*_NAME_ALPHABETS, *others))), "a")
    return _recoded(body + more * longer, (*_NAME_ALPHABETS, *others), key, tweak) + end


def _check_digit(digits: str) -> str:
    """The last digit of a card number that begins so."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """What stands for a value; attempt: another one each."""
    tweak, longer = f"{kind}:{attempt}", attempt // ATTEMPTS_PER_LENGTH
    if kind == "email":  # under a domain that nobody can own
        return _recoded("a" * longer + value.rpartition(".")[0], _ALPHABETS, key, tweak) + ".example"
    if kind in ("local phone", "social security"):
        return _recoded(value + "0" * longer, _ALPHABETS, key, tweak)
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(_enciphered(int(ipaddress.IPv6Address(value)), 1 << 128, key, tweak)))
    if kind == "phone":  # the country stays
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + _recoded(value[len(country):] + "0" * longer, _ALPHABETS, key, tweak)
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))))
        return ".".join(map(str, _enciphered(number, 1 << 32, key, tweak).to_bytes(4)))
    if kind == "card":  # the issuer's digit stays, and so does whether the number is well formed
        digits = re.sub(r"\D", "", value)
        if _check_digit(digits[:-1]) != digits[-1]:
            return value[0] + _recoded(value[1:], _ALPHABETS, key, tweak)
        body = value[0] + _recoded(value[1:-1], _ALPHABETS, key, tweak)
        return body + _check_digit(re.sub(r"\D", "", body))
    return _renamed(value, key, tweak, longer)


def _initial(letter: str, key: bytes) -> str:
    """Another initial, a different one for each."""
    small = letter.lower()[0]
    letters = _ALPHABETS[1] if small in _ALPHABETS[1] else _related(small)
    by = 1 + int.from_bytes(hashlib.blake2b(b"initial", key=key).digest()) % max(1, len(letters) - 1)
    other = letters[(letters.index(small) + by) % len(letters)]
    return other.upper() if letter.isupper() else other


def _replaced(kind: str, found: str, key: bytes, again: dict[tuple[str, str], int]) -> str:
    """What stands for a piece of personal data, given the attempts of values that need more than one."""
    def part(m: re.Match) -> str:
        if len(m[0]) == 1:
            return _initial(m[0], key)
        small = m[0].lower()
        new = surrogate(kind, small, key, again.get((kind, small), 0))
        return new.upper() if m[0].isupper() else "".join(c.upper() if o.isupper() else c for c, o in zip(new, m[0].ljust(len(new)), strict=False))

    if kind == "name":
        return _PART.sub(part, found)
    value = _whole(kind, found)
    return surrogate(kind, value, key, again.get((kind, value), 0))


def _entities(docs: DataFrame) -> DataFrame:
    """Every different piece of personal data: kind, value."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, value) for text in batch.column("text").to_pylist() if text
                     for a, b, kind in find_personal(text) for value in _values(kind, text[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["kind", "value"])

    return docs.select("text").mapInArrow(scan, "kind string, value string").distinct()


def _exceptions(entities: DataFrame, key: bytes) -> DataFrame:
    """kind, value, attempt of the values whose first surrogate is real or taken."""
    @F.pandas_udf("string")
    def named(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, int(a)) for k, v, a in zip(kind, value, attempt, strict=True)], dtype=object)

    plan = staged(entities.withColumn("attempt", F.lit(0)).withColumn("stands", named("kind", "value", "attempt")), "surrogates")
    while True:
        real = plan.select(F.col("kind"), F.col("value").alias("stands")).distinct()
        taken = plan.groupBy("kind", "stands").agg(F.min("value").alias("owner"), F.count("*").alias("n")).where("n > 1")
        clash = (plan.join(real, ["kind", "stands"], "left_semi").select("kind", "value")
                 .union(plan.join(taken, ["kind", "stands"]).where("value != owner").select("kind", "value")).distinct())
        clash = staged(clash.withColumn("again", F.lit(1)), "clashes")
        if clash.isEmpty():
            return plan.where("attempt > 0").select("kind", "value", "attempt")
        plan = plan.join(clash, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
        plan = staged(plan.withColumn("stands", F.when(F.col("again").isNull(), F.col("stands")).otherwise(
            named("kind", "value", "attempt"))).drop("again"), "surrogates")


def _with_exceptions(rows: DataFrame, exceptions: DataFrame) -> DataFrame:
    """The rows with the exceptions that each one's text has, in `again`."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(hashlib.sha256(text.encode()).hexdigest(), kind, value) for text in batch.column("text").to_pylist() if text
                     for a, b, kind in find_personal(text) for value in _values(kind, text[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in range(3)], names=["print", "kind", "value"])

    having = rows.select("text").mapInArrow(scan, "print string, kind string, value string").distinct()
    own = (join_hot(having, exceptions, ["kind", "value"], "print").groupBy("print")
           .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("again")))
    return join_hot(rows.withColumn("print", F.sha2("text", 256)), own, ["print"], "doc", "left").select("doc", "text", "again")


def replace_personal(docs: DataFrame, key: bytes, *, keep: list[str], text: str = "text",
                     most_exceptions: int = MOST_EXCEPTIONS) -> DataFrame:
    """Per document its columns `keep` in a struct `doc`, the text with surrogates, and n_replaced.

    Emails, phone numbers with a country or of ten digits in groups, IP addresses, card and
    social security numbers and names after a title are replaced, and so are the parts of
    such a name wherever else the document has them.
    n_replaced counts each place.  The same key gives the same surrogates for the same corpus; keep it
    secret, as it also leads back.  A null text stays null; repeated rows come out
    each.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").alias("text"))
    exceptions = staged(_exceptions(_entities(rows), key), "exceptions")
    schema = rows.withColumn("n_replaced", F.lit(0).cast("long")).schema
    joined = exceptions.count() > most_exceptions
    if joined:
        rows = _with_exceptions(rows, exceptions)
    everywhere = {} if joined else {(r["kind"], r["value"]): r["attempt"] for r in exceptions.collect()}

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            own = batch.column("again").to_pylist() if joined else [None] * len(batch)
            for whole, exceptional in zip(batch.column("text").to_pylist(), own, strict=True):
                again = {(x["kind"], x["value"]): x["attempt"] for x in exceptional} if exceptional else everywhere
                parts, last, n = [], 0, 0
                for a, b, kind in find_personal(whole or ""):
                    parts += [whole[last:a], _replaced(kind, whole[a:b], key, again)]
                    last, n = b, n + 1
                texts.append("".join([*parts, whole[last:]]) if n else whole)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["doc", "text", "n_replaced"])

    return rows.mapInArrow(rewrite, schema)


def surrogate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data, under a key made for this run."""
    import secrets

    return replace_personal(documents(spark, folder), secrets.token_bytes(32), keep=["doc_id"]).select("doc.doc_id", "text", "n_replaced")
