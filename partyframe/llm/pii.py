"""Personal data in texts, found with SQL functions alone.

Patterns propose spans, checksums and ranges confirm them, and words close to a
span, on either side, raise its score. Spans count in characters, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    bare = lambda part: F.regexp_replace(part, "^0+(?=.)", "")
    return F.forall(F.split(value, r"\."), lambda part: F.when(F.length(bare(part)) <= 3, bare(part).cast("int") <= 255).otherwise(False))


def _mod_97(value: Column) -> Column:
    """The ISO 7064 check of an account number: its letters read as 10 to 35, the first four characters last."""
    bare = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(bare, 5, 64), F.substring(bare, 1, 4))
    number = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise((r * F.when(c >= "A", 100).otherwise(10) + number(c)) % 97))
    return rest == 1


#: Country codes by the length of their account numbers.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD", 28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """A number as long as its country has it, so that a word behind it stays out; for other codes, up to the last group."""
    rest = lambda n: rf"(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = "(?:" + "|".join(f"(?:{codes})[0-9]{{2}}{rest(length - 4)}" for length, codes in _IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
    gap = f"(?: (?!{known}))?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{known}|[A-Z]{{2}}[0-9]{{2}}(?:{gap}[A-Z0-9]{{4}}){{2,7}}(?:{gap}[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Kind:
    """What to look for: a pattern, a check of what it finds, a score from 0 to 1, and words that raise it by 0.4. Texts without ``sign`` are passed over."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    sign: str = ""


#: A pattern starts only where a run of its characters does, and never steps back, so long runs take linear time.
#: Those for numbers look for a digit first and then at what stands before it, which is faster than looking back everywhere.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "ip|address|server|host", "."),
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", lambda v: F.call_function("luhn_check", _digits(v)), 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile", "+"),
    Kind("iban", _iban_pattern(), _mod_97, 0.8, "iban|account|bank"),
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax id", "-"),
)
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CHUNK_CHARS = 512
_BLOCK = 128
_PLACES = "array<struct<start:int,end:int,value:string>>"
_FOUND = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The results of combining numbers from the first on, after each of them, starting at 0.

    Adding to an array copies it, so the results grow in blocks and the time stays close to linear.
    """
    grow = lambda numbers, start: F.aggregate(numbers, F.array(start), lambda done, v: F.array_append(done, combine(F.element_at(done, -1), v)))

    def in_blocks(numbers: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(numbers, at, _BLOCK))
        starts = grow(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)), F.lit(0))
        return _bound(starts, lambda start: F.flatten(F.transform(blocks, lambda block, i: F.slice(grow(block, F.get(start, i)), 2, _BLOCK))))

    return _bound(values, in_blocks)


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given in chunks, without a walk through all of it."""
    first = F.floor(start / CHUNK_CHARS).cast("int")
    part = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK_CHARS).cast("int") - first + 1), "")
    return F.substr(part, start - first * CHUNK_CHARS + 1, F.greatest(end - start, F.lit(0)))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))


def _places(text: Column, kind: Kind) -> Column:
    """Leftmost matches that pass the check, with their places: what lies between matches tells how far along each is.

    Only texts with a match are split around it, as most have none and a split takes as long as the search.
    """

    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), values.alias("value"))
        return _bound(F.filter(pairs, lambda p: p["value"].isNotNull()), with_ends)

    def with_ends(found: Column) -> Column:
        ends = _running(F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        return F.zip_with(found, ends, lambda p, end: F.struct((end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value")))

    none = F.array().cast(_PLACES)
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    places = _bound(values, lambda v: F.when(F.size(v) > 0, F.filter(placed(v), lambda s: kind.check(s["value"])).cast(_PLACES)).otherwise(none))
    return F.when(text.contains(kind.sign), places).otherwise(none) if kind.sign else places


def _scored(places: Column, chunks: Column, kind: Kind) -> Column:
    """The places of one kind whose score is high enough, given the words around them."""

    def scored(span: Column) -> Column:
        around = F.concat(_cut(chunks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]), F.lit("\n"), _cut(chunks, span["end"], span["end"] + CONTEXT_CHARS))
        near = F.lower(around).rlike(rf"\b({kind.context})")
        score = F.when(near, F.least(F.lit(1.0), F.lit(kind.score + 0.4))).otherwise(F.lit(kind.score))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), score.alias("score"))

    return F.filter(F.transform(places, scored), lambda s: s["score"] >= LEAST_SCORE).cast(_FOUND)


def find_personal_data(text: Column) -> Column:
    """All spans (kind, start, end, value, score) in a text, by kind in the order of ``KINDS``, then by start; none in a null or empty text.

    Spans of one kind never overlap; those of different kinds can.
    """
    whole = F.coalesce(text, F.lit(""))

    def scored(places: Column) -> Column:
        return _bound(_chunks(whole), lambda chunks: F.concat(*[_scored(F.get(places, F.lit(i)), chunks, kind) for i, kind in enumerate(KINDS)]))

    by_kind = F.array(*[_places(whole, kind) for kind in KINDS])
    return _bound(by_kind, lambda places: F.when(F.exists(places, lambda p: F.size(p) > 0), scored(places)).otherwise(F.array().cast(_FOUND)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and overlapping spans by that of the first; null stays null."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(found: Column, chunks: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), _running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b)))  # how far the spans before each one go
        parts = F.zip_with(found, F.slice(reached, 1, F.size(found)), lambda s, at: F.when(s["start"] >= at, F.concat(_cut(chunks, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), _bound(F.element_at(reached, -1), lambda at: _cut(chunks, at, F.size(chunks) * CHUNK_CHARS)))

    whole = _bound(ordered, lambda found: _bound(_chunks(text), lambda chunks: replaced(found, chunks)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
