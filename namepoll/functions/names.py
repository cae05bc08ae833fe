"""Column expressions for domain names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from namepoll.rules import REVERSE_MARKER


def is_forward_lookup(column: str) -> Column:
    """Return true if the value does not contain the reverse-lookup marker (case-sensitive)."""
    return ~F.col(column).contains(REVERSE_MARKER)


def ascii_lower(name: Column) -> Column:
    """Lowercase only A-Z, since DNS treats all other characters as case-sensitive."""
    is_ascii = F.length(name) == F.octet_length(name)
    translated = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(name)).otherwise(translated)


def normalize_name(name: Column) -> Column:
    """Trim spaces, lowercase ASCII letters and strip the trailing root dot."""
    lowered = ascii_lower(F.trim(name))
    return F.when(
        lowered.endswith("."), F.left(lowered, F.length(lowered) - 1)
    ).otherwise(lowered)


def is_nonempty_name(name: Column) -> Column:
    """Return true if the normalized name would be non-empty; much cheaper than `normalize_name`."""
    return ~F.trim(name).isin("", ".")


def labels(name: Column) -> Column:
    """Split a name into its dot-separated labels, including empty ones."""
    return F.split(name, r"\.")


def last_labels(name: Column, count: Column) -> Column:
    """Return the last `count` labels of a name as a string."""
    return F.call_function("substring_index", name, F.lit("."), -count)


def self_and_parents(name: Column) -> Column:
    """Return the name and all its parent domains: `a.b.c` gives `c`, `b.c` and `a.b.c`."""
    depths = F.sequence(F.lit(1), F.size(labels(name)))
    return F.transform(depths, lambda depth: last_labels(name, depth))


def in_hash_sample(column: str, sixteenths: int) -> Column:
    """Return true for a deterministic `sixteenths`/16 sample, based on the first MD5 hex digit."""
    first_digit = F.substring(F.md5(column), 1, 1)
    return first_digit.isin([f"{digit:x}" for digit in range(sixteenths)])
