"""String expressions for lists, ids, email addresses and codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder substituted for a missing email address before encoding.
NO_EMAIL = "no_email"

# Words are delimited by a space, tab, line feed or any ASCII punctuation except the apostrophe.
WORD_SEPARATORS = ' \t\n!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def list_to_text(items: Column, quote: bool = False) -> Column:
    """Join non-null elements as `1, 2` or `'a', 'b'`, unescaped. Return '' for an empty array and null for null."""
    strings = items.cast("array<string>")
    if not quote:
        return F.array_join(strings, ", ")
    quote_char = F.when(F.array_max(strings).isNull(), "").otherwise("'")
    return F.concat(quote_char, F.array_join(strings, "', '"), quote_char)


def encode_pii(text: Column, default: str = NO_EMAIL) -> Column:
    """Base64-encode the UTF-8 bytes without line breaks. This is obfuscation, not encryption."""
    encoded = F.base64(F.coalesce(text, F.lit(default)).cast("binary"))
    return F.replace(encoded, F.lit("\r\n"))


def normalize_id(value: Column) -> Column:
    """Cast an id to string, without the `.0` suffix or exponent introduced by a float conversion."""
    bigint_value = value.try_cast("bigint")
    is_integral_float = F.typeof(value).isin("float", "double") & (
        bigint_value == value.try_cast("double")
    )
    return F.when(is_integral_float, bigint_value.cast("string")).otherwise(
        F.regexp_replace(value.cast("string"), r"\.0\z", "")
    )


def strip_chars(text: Column, chars: str = "'") -> Column:
    """Remove every character in `chars` from a string or UTF-8 binary column, returning a string."""
    return F.translate(text.cast("string"), chars, "")


def replace_prefix(name: Column, old: str, new: str) -> Column:
    """Replace the prefix `old` with `new`, leaving names without that prefix unchanged."""
    return F.when(
        name.startswith(old), F.concat(F.lit(new), F.substr(name, F.lit(len(old) + 1)))
    ).otherwise(name)


def decode_codes(
    code: Column, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map a code to its label, or to `default` if the code is null or unmapped."""
    return F.coalesce(
        *[F.when(code == key, label) for key, label in labels.items()], F.lit(default)
    )


def words(text: Column) -> Column:
    """Tokenize the full text into lowercase words, in order. Return an empty array for null."""
    separator_pattern = "[" + "".join("\\" + char for char in WORD_SEPARATORS) + "]+"
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), separator_pattern), ""
    )
