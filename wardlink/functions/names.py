"""Place-name normalisation as Spark Column expressions.

All functions take and return `Column`s and compile to built-in expressions
(regexes, translate, replace), so they run inside whole-stage code generation
with no Python evaluation. Null input gives null output throughout.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlink import rules
from wardlink.functions._memo import reuse_columns

ColumnOrName = Column | str

# White space as Python's str.strip() understands it: the Unicode White_Space
# property plus the four ASCII information separators.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prefix_alternation(prefixes: Iterable[str]) -> str:
    return "|".join(re.escape(p) for p in prefixes)


@reuse_columns
def strip_title(c: ColumnOrName, titles: Sequence[str] | None = None) -> Column:
    """Remove the first listed title that prefixes the name, ignoring case, once.

    Only after a hit is the remainder stripped of white space at both ends; a
    name with no listed prefix is returned unchanged. Titles are matched in the
    given order with no word boundary, so `PhườngĐúc` loses `Phường`.
    """
    titles = [k for k, _ in rules.TITLE_RULES] if titles is None else list(titles)
    pattern = rf"(?s)^(?iu:{_prefix_alternation(titles)}){_WS}*(.*?){_WS}*\z"
    return F.regexp_replace(_col(c), pattern, "$1")


@reuse_columns
def canonical_title(c: ColumnOrName, title_rules: Sequence[tuple[str, str]] | None = None) -> Column:
    """Map a raw title to the canonical title of the first rule whose key prefixes it.

    Keys are lower case and compared with the lower-cased input; an input that
    no key prefixes is returned unchanged.
    """
    title_rules = rules.TITLE_RULES if title_rules is None else title_rules
    col = _col(c)
    low = F.lower(col)
    expr = None
    for key, value in title_rules:
        cond = low.startswith(F.lit(key))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return col if expr is None else expr.otherwise(col)


def _fold_table() -> tuple[str, str]:
    """Letters with diacritics and their base letters, built from Unicode decompositions."""
    src, dst = [], []
    ranges = [range(0x00C0, 0x0250), range(0x1E00, 0x1F00)]
    for r in ranges:
        for cp in r:
            ch = chr(cp)
            dec = unicodedata.normalize("NFD", ch)
            base = dec[0]
            if len(dec) > 1 and base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in dec[1:]):
                src.append(ch)
                dst.append(base)
    # Letters whose stroke or slash is not a combining mark, and the no-break space.
    extra = {"đ": "d", "Đ": "D", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "ħ": "h", "Ħ": "H", "ı": "i", "ŧ": "t", "Ŧ": "T", "\u00a0": " "}
    for k, v in extra.items():
        src.append(k)
        dst.append(v)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


@reuse_columns
def ascii_key(c: ColumnOrName) -> Column:
    """ASCII match key: letters folded to their base letter, marks dropped, lower case, no spaces.

    Each letter with diacritics becomes its base letter (đ and Đ become d),
    combining marks are dropped (so decomposed and composed text agree), U+00A0
    becomes a space, then the text is lower-cased and every U+0020 removed.
    Other characters such as `-` and `'` are kept.
    """
    folded = F.translate(_col(c), _FOLD_SRC, _FOLD_DST)
    no_marks = F.regexp_replace(folded, r"\p{M}+", "")
    return F.replace(F.lower(no_marks), F.lit(" "), F.lit(""))


def strip_qualifier(c: ColumnOrName) -> Column:
    """Cut a name at its first `(`, without trimming: `CaoLãnh(Thànhphố)` gives `CaoLãnh`."""
    return F.substring_index(_col(c), "(", 1)


def recode_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in `mapping`; other values pass through."""
    col = _col(c)
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        cond = col == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(col)


def replace_substrings(c: ColumnOrName, fixes: Sequence[tuple[str, str]]) -> Column:
    """Apply literal substring replacements once each, in order (not idempotent)."""
    return reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), fixes, _col(c))


def remove_spaces(c: ColumnOrName) -> Column:
    """Delete every U+0020; other white space is kept."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def canonical_number(c: ColumnOrName) -> Column:
    """Drop leading zeros from an all-ASCII-digit name: `007` gives `7`, `00` gives `0`."""
    return F.regexp_replace(_col(c), r"^0+(?=[0-9]+\z)", "")


@reuse_columns
def english_label_key(c: ColumnOrName, word: tuple[str, str], titles: Sequence[str] | None = None) -> Column:
    """Name key of the replacement layer, comparable with the base layer's ASCII key.

    `word` such as ("District", "Quan") is replaced case-sensitively, then the
    text is lower-cased, its spaces removed and the first ASCII title that
    prefixes it stripped once. No transliteration and no zero stripping.
    """
    titles = rules.ASCII_TITLES if titles is None else titles
    replaced = F.replace(_col(c), F.lit(word[0]), F.lit(word[1]))
    return strip_title(remove_spaces(F.lower(replaced)), titles)
