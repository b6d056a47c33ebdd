"""Text helpers: element text of HTML fragments, slugs and label stems.

Spark has no HTML entity decoding or Unicode normalisation, so two small
Arrow UDFs cover exactly those steps; tags, line breaks and
everything else are JVM expressions. Both are marked as nondeterministic, though
they aren't: Spark then evaluates them where they stand and once. It would
otherwise copy them, and the extraction regexes that they read, into every later
filter on the cleaned texts and push that filter below a repartitioning. Name the
text as a column before using it more than once. Both have the same type, so a
folded text and the text itself come from one Python worker.
"""

from __future__ import annotations

import html
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType


@arrow_udf(StringType())
def _ascii_fold(values: pa.Array) -> pa.Array:
    """Unicode NFKD, then drop every non-ASCII character."""
    if pc.all(pc.string_is_ascii(values)).as_py() is not False:
        return values
    folded = [v and unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii") for v in values.to_pylist()]
    return pa.array(folded, type=pa.string())


_ascii_fold = _ascii_fold.asNondeterministic()


@arrow_udf(StringType())
def _unescape_strip(values: pa.Array) -> pa.Array:
    """Decode HTML entities, then trim white space at both ends.

    Values without ``&`` (nearly all) are only trimmed, with Arrow compute
    kernels; the entity decoder runs on the rest."""
    trimmed = pc.utf8_trim_whitespace(values)
    coded = pc.fill_null(pc.match_substring(values, "&"), False)
    if not pc.any(coded).as_py():
        return trimmed
    decoded = [html.unescape(v).strip() if c else t
               for v, t, c in zip(values.to_pylist(), trimmed.to_pylist(), coded.to_pylist())]
    return pa.array(decoded, type=pa.string())


_unescape_strip = _unescape_strip.asNondeterministic()


def decode_entities(value: Column) -> Column:
    """Decode HTML entities (named and numeric) and trim white space at both
    ends. Null stays null."""
    return _unescape_strip(value)


def html_text(fragment: Column) -> Column:
    """Text of an HTML fragment: ``<br>`` read as a newline, tags removed,
    entities decoded, white space trimmed. Null stays null."""
    no_br = F.regexp_replace(fragment, r"(?i)<br\s*/?>", "\n")
    no_tags = F.regexp_replace(no_br, r"<[^>]*>", "")
    return _unescape_strip(no_tags)


def ascii_fold(value: Column) -> Column:
    """NFKD followed by dropping non-ASCII characters: accents fall off, letters
    without a decomposition (``ß``, CJK) disappear."""
    return _ascii_fold(value)


def slug(name: Column, folded: bool = False) -> Column:
    """Team slug used in match keys: fold to ASCII (unless ``name`` is ``folded``),
    delete characters other than letters, digits, white space, ``_`` and ``-``,
    collapse white space, trim and turn spaces into ``_``. Case and hyphens stay."""
    folded = name if folded else ascii_fold(name)
    kept = F.regexp_replace(folded, r"[^a-zA-Z0-9\s_-]", "")
    collapsed = F.regexp_replace(kept, r"\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ +| +$", "")
    return F.regexp_replace(trimmed, " ", "_")


def match_key(home: Column, away: Column, date_text: Column, folded: bool = False) -> Column:
    """Cross-feed match key ``<slug(home)>_vs_<slug(away)>_<dd/MM/yyyy>`` of names that may be ``folded``."""
    return F.concat(slug(home, folded), F.lit("_vs_"), slug(away, folded), F.lit("_"), date_text)


def metric_stem(label: Column) -> Column:
    """Conform a displayed statistic label to its column stem: fold to ASCII,
    spaces to ``_``, keep ``[a-zA-Z0-9_]``, lower-case, collapse and trim ``_``."""
    folded = ascii_fold(label)
    underscored = F.regexp_replace(folded, " ", "_")
    kept = F.lower(F.regexp_replace(underscored, r"[^a-zA-Z0-9_]", ""))
    collapsed = F.regexp_replace(kept, r"_+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")


def capitalize_first(value: Column) -> Column:
    """First character upper-cased, all others lower-cased (Unicode-aware)."""
    return F.concat(F.upper(F.substring(value, 1, 1)), F.lower(F.substring(value, 2, 1 << 30)))


def cut_at_newline(value: Column) -> Column:
    """Text before the first newline, trimmed of white space."""
    return F.regexp_replace(F.substring_index(value, "\n", 1), r"^\s+|\s+$", "")
