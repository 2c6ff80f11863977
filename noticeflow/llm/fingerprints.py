"""Document fingerprints by winnowing.

Every ``gram`` neighbouring words of a text are rolled into one hash.  Of each ``window`` neighbouring
hashes the smallest is chosen, the rightmost one if several are equal.  The chosen hashes and their
places are the fingerprint, a small part of all.  Two guarantees follow: texts that share
``gram + window - 1`` words in a row share a fingerprint hash, and no match is shorter than ``gram``
words.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 8
#: Thai to Khmer, kana and Han: scripts that put no spaces between words.
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]"
#: White space, punctuation and signs, by ranges that a pattern can test quickly.
_BETWEEN_WORDS = ("[\\x00-\\x2f\\x3a-\\x60\\x7b-\\xa9\\xab-\\xb1\\xb4\\xb6-\\xb8\\xbb\\xbf"
                  "\u2000-\u206f\u3000-\u303f\uff00-\uff0f]+")
#: The lowest bits of a window's choice tell the place; no array is longer than they can count.
_PLACES = (1 << 28) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _over_neighbours(values: Column, n: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``n`` neighbours of an array, or over all elements if they are fewer.

    Results over 1, 2, 4, ... neighbours are built from each other, so the passes grow with the
    logarithm of ``n``.  The last pass may overlap, which neither a minimum nor a hash minds.
    ``combine`` must skip nulls.
    """
    def pass_over(step: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, at: combine(x, F.get(v, at + step)))

    reach = 1
    while reach < n:
        step = min(reach, n - reach)
        values = _with(values, pass_over(step))
        reach += step
    return _with(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (n - 1), F.lit(1))))


def words_of(text: Column) -> Column:
    """A text's words in lower case, without punctuation.  Each character of a script that puts no
    spaces between words is a word."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), _BETWEEN_WORDS), lambda w: w != "")


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``array<struct<hash: long, position: int>>``: the chosen hashes of a text, by position.

    ``position`` is the number of words before the gram.  A null text counts as empty.  A text of fewer
    than ``gram`` words has one hash of all of them, and one without words a hash of the text itself.
    """
    text = F.coalesce(text, F.lit(""))
    hashed = _with(words_of(text), lambda words: F.when(F.size(words) == 0, F.array(F.xxhash64(text)))
                   .otherwise(F.transform(words, lambda w: F.xxhash64(w))))

    def choose(hashes: Column) -> Column:
        # Of equal hashes the one further right counts as smaller.
        ranked = F.transform(hashes, lambda h, at: h.bitwiseAND(F.lit((1 << 63) - 1 - _PLACES)) - at)
        # Windows that choose the same place are neighbours.
        chosen = _with(_over_neighbours(ranked, window, F.least), lambda least: F.filter(
            least, lambda c, at: (at == 0) | (c != F.get(least, at - 1))))
        places = F.transform(chosen, lambda c: (-c).bitwiseAND(F.lit(_PLACES)).cast("int"))
        return F.transform(places, lambda at: F.struct(F.get(hashes, at).alias("hash"),
                                                       at.alias("position")))

    return _with(_over_neighbours(hashed, gram, F.xxhash64), choose)


def likeness(left: Column, right: Column) -> Column:
    """The part of the distinct hashes of two fingerprints that both have, from 0 to 1."""
    a, b = left["hash"], right["hash"]
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as text: ``position:hash`` in hexadecimal digits, separated by spaces."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(
        ":", F.lower(F.hex(f["position"])), F.lower(F.hex(f["hash"])))), " ")
