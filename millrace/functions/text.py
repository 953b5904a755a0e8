"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so "o'bel-vey" becomes "O'Bel-Vey".

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = F.regexp_extract_all(text, F.lit(f"{_CASED}++|{_UNCASED}++"), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def substring_before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last ``separator``, or the full string if there is none."""
    suffix = F.substring_index(text, separator, -1)
    prefix = F.left(text, F.length(text) - F.length(suffix) - len(separator))
    return F.when(text.contains(separator), prefix).otherwise(text)


def normalize_uuid(text: Column) -> Column:
    """Format a UUID in lowercase 8-4-4-4-12 form, or return null if it is invalid.

    Accepts 32 hex digits with any casing and hyphenation.
    """
    digits = F.translate(text, "ABCDEF-", "abcdef")
    formatted = F.regexp_replace(
        digits, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(digits.rlike(r"\A[0-9a-f]{32}\z"), formatted)


def split_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator instead of a regex."""
    pattern = "".join(char if char.isalnum() else f"\\{char}" for char in separator)
    return F.split(text, pattern, limit)


def text_to_map(text: Column, entry_separator: str, key_separator: str) -> Column:
    """Parse delimited key-value pairs such as ``a:1|b:2`` into a map.

    An entry without a key separator has a null value. A duplicate key keeps its first value,
    whereas ``str_to_map`` would fail the job.
    """

    def parse_entry(entry: Column, position: Column) -> Column:
        parts = split_literal(entry, key_separator, 2)
        return F.struct(
            parts[0].alias("key"), position.alias("at"), F.get(parts, 1).alias("value")
        )

    def to_deduplicated_map(entries: Column) -> Column:
        deduplicated = F.filter(
            entries, lambda x, i: ~x.key.eqNullSafe(F.get(entries, i - 1).key)
        )
        return F.map_from_arrays(deduplicated.key, deduplicated.value)

    # Wrap the entries in a single-element array so they are sorted once, not once per reference.
    sorted_entries = F.sort_array(
        F.transform(split_literal(text, entry_separator), parse_entry)
    )
    return F.transform(F.array(sorted_entries), to_deduplicated_map)[0]


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded string, preserving plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
