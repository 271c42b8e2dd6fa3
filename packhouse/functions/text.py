"""String cleaning and normalization.

Helpers applied to around a hundred columns at once return SQL strings, because a single ``selectExpr`` builds that
many expressions much faster than the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 is the highest. Spark's default trim() only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

# Regex character class fragments for the same whitespace characters and for Hangul syllables.
_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_HANGUL = "가-힣"

# Placeholder that spreadsheet tools write for missing values.
_MISSING = "nan"


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace and replaces null with ''."""
    return f"btrim(coalesce({text}, ''), '{WHITESPACE}')"


def scrub_sql(text: str) -> str:
    """Return SQL that replaces null and the exact value 'nan' with ''."""
    return f"if({text} != '{_MISSING}', {text}, '')"


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(F.btrim(text, F.lit(WHITESPACE)) == "", F.lit(True))


def extract_digits(phone: Column | str) -> Column:
    """Keep only ASCII digits so that phone numbers match regardless of formatting."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def normalize_address(address: Column | str) -> Column:
    """Remove whitespace and commas, the usual differences between variants of the same address."""
    return F.regexp_replace(address, f"[,{_SPACE}]+", "")


def plain_text(text: Column | str, keep_hangul: bool = False) -> Column:
    """Normalize text to lowercase ASCII letters, digits and spaces for matching and label printing.

    Whitespace is collapsed before other characters are stripped, so removing a whole word leaves a double space.
    """
    collapsed = F.regexp_replace(F.lower(text), f"[{_SPACE}]+", " ")
    cleaned = F.regexp_replace(
        collapsed, f"[^a-z0-9 {_HANGUL if keep_hangul else ''}]+", ""
    )
    return F.coalesce(F.trim(cleaned), F.lit(""))


def sort_code(sku_names: Column | str) -> Column:
    """Concatenate the first character of each newline-separated item, after removing symbols and blank items."""
    items = F.split(
        F.regexp_replace(sku_names, f"[^{_HANGUL}a-zA-Z0-9{_SPACE}]+", ""), "\n"
    )
    initials = F.transform(
        items, lambda item: F.when(~is_blank(item), F.substring(item, 1, 1))
    )
    return F.concat_ws("", initials)
