"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are assignments such as ``token = "..."``, access keys and long runs
of hexadecimal digits.  Beyond them, candidate strings are scored by the Shannon
entropy of a sliding window over one character class at a time: base-64
characters and hexadecimal digits have their own window and limit.  Moving the
window by one character changes two counts, and the entropy is updated from
those.  An allow list suppresses what is random but harmless (UUIDs, announced
digests, placeholders).

Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.spans import match_spans

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6
KNOWN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

PLACEHOLDERS = "example|placeholder|changeme|dummy|x{6}|0123456789|abcdefgh"
#: A placeholder that is a word of its own, with the separators behind it.  What follows may still be a secret.
PLACEHOLDER_WORD = (
    rf"(?<![A-Za-z0-9+])(?:[A-Z]?[a-z]*|[A-Z]*)(?i:{PLACEHOLDERS})(?:[a-z]*|[A-Z]*)[0-9]*(?![A-Za-z0-9+])[/_=-]*"
)
#: Three places where capitals stand as in no written word, such as "xQZ", "QZx" or "QxZ".
MIXED_CASES = r"(?:.*?(?=[A-Z]{2}[a-z]|[a-z][A-Z]{2}|[A-Z][a-z][A-Z]).){3}"

#: Random-looking strings that are no secrets: UUIDs, digests announced as such, placeholders, words, numbers.
#: Letters alone count as words if they have separators or capitals, but no random mix of cases.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[/_=-]*$"
    r"|^(sha1|sha256|sha512|md5)[-_=]"
    rf"|(?i:{PLACEHOLDERS})"
    rf"|^(?!{MIXED_CASES})(?![a-z]+$|[A-Z]+$)[A-Za-z+/_=-]+$"
    r"|^[0-9+/_=-]+$"
)


@dataclass(frozen=True)
class CharacterClass:
    """``limit``: bits per character from which a window of ``window`` characters counts as random."""

    alphabet: str
    window: int
    limit: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"

    @property
    def apart_from_placeholders(self) -> str:
        """Placeholder words, and strings of the class between them."""
        return f"{PLACEHOLDER_WORD}|(?:(?!{PLACEHOLDER_WORD})[{self.alphabet}]){{{self.window},}}+"


#: The hyphen comes last, where it stands for itself in a pattern.
CLASSES = (
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 20, 3.9),
    CharacterClass("0123456789abcdefABCDEF", 16, 3.0),
)


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for no occurrence."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def peak_entropy(text: Column, kind: CharacterClass) -> Column:
    """Highest entropy, in bits per character, of all windows over ``text``.

    ``text`` holds characters of the class only and fills one window at least.
    A window of w characters with counts c has entropy log2 w - sum(c log2 c) / w,
    so the window with the smallest sum counts.
    """
    w = kind.window
    codes = F.transform(F.slice(F.split(text, ""), F.lit(1), F.char_length(text)), lambda x: F.instr(F.lit(kind.alphabet), x))
    first = F.slice(codes, 1, w)
    counts = F.transform(F.sequence(F.lit(1), F.lit(len(kind.alphabet))), lambda k: F.size(F.filter(first, lambda c: c == k)))
    total = F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + _weight(c))
    start = F.struct(counts.alias("counts"), total.alias("total"), total.alias("least"))
    moves = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - w).alias("out"), F.slice(codes, F.lit(w + 1), F.size(codes)).alias("into"))

    def move(state: Column, step: Column) -> Column:
        gone, come = F.get(state["counts"], step["out"] - 1), F.get(state["counts"], step["into"] - 1)
        change = _weight(gone - 1) - _weight(gone) + _weight(come + 1) - _weight(come)
        total = state["total"] + F.when(step["out"] == step["into"], 0.0).otherwise(change)
        counts = F.transform(
            state["counts"],
            lambda c, k: c - (step["out"] == k + 1).cast("int") + (step["into"] == k + 1).cast("int"),
        )
        return F.struct(counts.alias("counts"), total.alias("total"), F.least(state["least"], total).alias("least"))

    return F.aggregate(moves, start, move, lambda state: F.lit(log2(w)) - state["least"] / w)


def _labelled(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _spans_if(text: Column, pattern: str) -> Column:
    """Spans of the pattern; texts without a match skip the costlier search for places."""
    return F.when(text.rlike(pattern), match_spans(text, pattern)).otherwise(F.array())


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _random_spans(text: Column, taken: Column, kind: CharacterClass) -> Column:
    """Strings of the class that look random, are not allowed and lie apart from ``taken`` spans."""

    def suspicious(span: Column) -> Column:
        able = (F.char_length(span["found"]) >= kind.window) & _apart(span, taken) & ~span["found"].rlike(ALLOWED)
        return F.when(able, peak_entropy(span["found"], kind) >= kind.limit).otherwise(False)

    spans = F.when(text.rlike(kind.pattern), match_spans(text, kind.apart_from_placeholders)).otherwise(F.array())
    return F.filter(spans, suspicious)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: doc_id, ``known`` and ``spans``.

    Both are arrays of (start, rank, end, kind) in order of start and kind, in
    code points with the end exclusive.  ``known`` has the known forms, ``spans``
    also the random strings that overlap none of them.  NULL counts as the empty
    text; texts without a secret have empty arrays.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_spans_if(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= SHORTEST_VALUE)
    known = F.concat(*(
        _labelled(spans, kind, rank)
        for rank, (kind, spans) in enumerate(zip(KNOWN_KINDS, (assigned, _spans_if(text, ACCESS), _spans_if(text, HEX)), strict=True))
    ))
    found = docs.select("doc_id", text.alias("text"), F.array_sort(known).alias("known")).withColumn("spans", F.col("known"))
    for kind in CLASSES:
        random = _random_spans(F.col("text"), F.col("spans"), kind)
        found = found.withColumn("spans", F.concat("spans", _labelled(random, ENTROPY_KIND, len(KNOWN_KINDS))))
    return found.select("doc_id", "known", F.array_sort("spans").alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
