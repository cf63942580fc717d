"""Label normalization matching Python's ``str.strip``, ``str.lower`` and ``str.title``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# ASCII letters come first because they are the fastest to match.
_CASED = r"[a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters: ``new-york`` gives ``New-York``, ``3rd`` gives ``3Rd``.

    ``initcap`` only treats spaces as word boundaries. If a run may follow any other character,
    a temporary space is inserted before each run and removed afterwards.
    """
    spaced = F.regexp_replace(text, f"{_CASED}+", " $0")
    capitalized = F.regexp_replace(F.initcap(spaced), f" (?={_CASED})", "")
    return F.when(F.rlike(text, F.lit(f"[^a-zA-Z ]{_CASED}")), capitalized).otherwise(
        F.initcap(text)
    )


def normalise(text: Column | str) -> Column:
    """Strip and title-case text so that variants differing only in case or surrounding whitespace match."""
    return title_case(strip(text))


def _has_printable_ascii_ends(text: Column) -> Column:
    """Check whether text starts and ends with a visible ASCII character. Indexing by byte avoids a full scan."""
    first_is_printable, last_is_printable = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return first_is_printable & last_is_printable


def fold_case(text: Column | str) -> Column:
    """Return a much cheaper, coarser key than :func:`normalise`: values that match there also match here.

    Lowercasing alone would not match sharp s (U+00DF) with ``Ss``, and uppercasing alone would not match it with
    its capital form. Spaces are removed because :func:`title_case` can leave an extra one before U+0149.
    Stripping indexes every character, so it is skipped when the first and last bytes show it would be a no-op.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.when(_has_printable_ascii_ends(text), text).otherwise(strip(text))
    return F.upper(F.replace(F.lower(stripped), F.lit(" ")))


def spelling(text: Column | str) -> Column:
    """Strip and lowercase a label to get its vocabulary lookup key."""
    return F.lower(strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or whitespace-only."""
    return F.coalesce(strip(text), F.lit("")) == ""
