"""Word tokenising and Pig Latin as JVM column expressions.

Words are maximal runs of Unicode letters and decimal digits in the
lower-cased text; every other character separates words.

Pig Latin treats its input as one word, and the first matching rule applies
to the lower-cased text.  The vowels are a, e, i, o, u and, as in the original
rules, the comma:

1. starts with ``y``: text + ``yay``;
2. no vowel at all (the empty string too): text + ``ay``;
3. starts with a vowel: text + ``yay``;
4. otherwise: the text from its first vowel on, then the part before it, + ``ay``.

NULL gives the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
TOKEN = r"(?U)\S+"
VOWEL = "[aeiou,]"


def words(text: Column) -> Column:
    """Array of the words of ``text``, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def pig_latin(text: Column) -> Column:
    t = F.lower(text)
    prefix = F.regexp_extract(t, f"^[^{VOWEL[1:-1]}]*", 0)
    rest = t.substr(F.length(prefix) + 1, F.length(t) + 1)
    return (
        F.when(text.isNull(), F.lit(""))
        .when(t.startswith("y"), F.concat(t, F.lit("yay")))
        .when(~t.rlike(VOWEL), F.concat(t, F.lit("ay")))
        .when(t.rlike("^" + VOWEL), F.concat(t, F.lit("yay")))
        .otherwise(F.concat(rest, prefix, F.lit("ay")))
    )


def pig_latin_by_token(text: Column) -> Column:
    """Rewrite each whitespace-separated token alone; join the results with one space."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), 0)
    return F.when(text.isNull(), F.lit("")).otherwise(F.array_join(F.transform(tokens, pig_latin), " "))
