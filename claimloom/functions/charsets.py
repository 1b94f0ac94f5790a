"""Encoding helpers for Windows-1252, the character set used by grouper files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from claimloom.domain import ITEM_SEPARATOR
from claimloom.functions.columns import ColumnOrName, as_column

# Spark encodes Latin-1 but not Windows-1252. The two differ only in the bytes 0x80 to 0x9F.
_CP1252_ONLY_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_LATIN_1_EQUIVALENTS = _CP1252_ONLY_CHARS.encode("cp1252").decode("latin-1")
_UNENCODABLE_PATTERN = rf"[^\x00-\x7F\xA0-\xFF{_CP1252_ONLY_CHARS}]"


def replace_unencodable(text: ColumnOrName) -> Column:
    """Replace each code point that Windows-1252 cannot encode with `?`."""
    return _convert_if_non_ascii(text, regexp_replace(text, _UNENCODABLE_PATTERN, "?"))


def encode_windows_1252(text: ColumnOrName) -> Column:
    """Encode text as Windows-1252 bytes. Apply `replace_unencodable` to the input first."""
    latin_1 = _convert_if_non_ascii(
        text, translate(text, _CP1252_ONLY_CHARS, _LATIN_1_EQUIVALENTS)
    )
    return encode(latin_1, "ISO-8859-1")


def escape_keys(keys: ColumnOrName) -> Column:
    """Percent-encode a delimited key list so it round-trips through the grouper without loss.

    ASCII lists without a `%`, such as lists of numeric keys, are returned unchanged.
    """
    keys = as_column(keys)
    encoded = replace(url_encode(keys), lit("+"), lit("%20"))
    escaped = replace(encoded, url_encode(lit(ITEM_SEPARATOR)), lit(ITEM_SEPARATOR))
    return when(keys.rlike(r"[%\P{ASCII}]"), escaped).otherwise(keys)


def unescape_keys(keys: ColumnOrName) -> Column:
    """Decode a key list or a single key encoded by `escape_keys`."""
    keys = as_column(keys)
    return coalesce(when(keys.contains("%"), try_url_decode(keys)), keys)


def _convert_if_non_ascii(text: ColumnOrName, converted: Column) -> Column:
    """Skip conversion for ASCII text, which is the common case and much cheaper to detect."""
    return when(octet_length(text) > length(text), converted).otherwise(as_column(text))
