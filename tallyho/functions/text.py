"""Repeatable identifiers and filler sentences for seeding tables.

Both are pure functions of their inputs (``md5`` of a seed and a row number),
so a seeding job can be re-run or retried on another executor and produce the
same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filler vocabulary for generated message bodies (classic lorem-ipsum words).
WORDS = (
    "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor "
    "incididunt ut labore et dolore magna aliqua enim ad minim veniam quis nostrud "
    "exercitation ullamco laboris nisi aliquip ex ea commodo consequat duis aute irure "
    "in reprehenderit voluptate velit esse cillum fugiat nulla pariatur excepteur sint "
    "occaecat cupidatat non proident sunt culpa qui officia deserunt mollit anim id est laborum"
).split()


def hex_id(*parts: Column | str) -> Column:
    """32 lower-case hex characters derived from the given parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def _digest_int(seed: Column, salt: str, width: int = 8) -> Column:
    """A non-negative integer from ``width`` hex digits of md5(seed:salt)."""
    h = F.md5(F.concat_ws(":", seed.cast("string"), F.lit(salt)))
    return F.conv(F.substring(h, 1, width), 16, 10).cast("long")


def sentence(seed: Column, mean_words: int = 15) -> Column:
    """A sentence of ``mean_words`` +/- 40% words separated by single spaces.

    The first letter is upper case and the sentence ends with a period.
    Word choice and length are derived from ``seed`` only.
    """
    low = max(1, round(mean_words * 0.6))
    high = max(low, round(mean_words * 1.4))
    n_words = F.lit(low) + F.pmod(_digest_int(seed, "len"), F.lit(high - low + 1))
    vocab = F.array(*[F.lit(w) for w in WORDS])
    positions = F.sequence(F.lit(1), n_words.cast("int"))
    words = F.transform(
        positions,
        lambda i: F.element_at(
            vocab,
            (F.pmod(F.conv(F.substring(F.md5(F.concat_ws(":", seed.cast("string"), i.cast("string"))), 1, 8),
                           16, 10).cast("long"), F.lit(len(WORDS))) + 1).cast("int")),
    )
    body = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(body, 1, 1)), F.substr(body, F.lit(2)), F.lit("."))
