"""Find identifiers in text: seed entities with known formats, and generic candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    forall,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

CANDIDATE_KIND = "identifier"
PII_KINDS = ("email", "ip", "card", "phone")

# Regex for each kind. Possessive quantifiers and lookbehinds don't change the matches; they stop
# Java's regex engine from recursing or rescanning within very long character runs.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Grouped digits, or a code of five or more characters containing a digit or an at sign.
    CANDIDATE_KIND: (
        r"(?<![\p{L}\p{N}])(?:\(?[0-9][0-9\x20().-]{4,}[0-9](?![\p{L}\p{N}@_]|[./-][\p{L}\p{N}])"
        r"|(?=[A-Za-z._/-]{0,64}+[0-9@])[A-Za-z0-9][A-Za-z0-9._@/+-]{3,}[A-Za-z0-9])"
    ),
    # A cloud access key id, or a value with a digit that is assigned to a password, token or key.
    "secret": (
        r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|(?=[A-Za-z_/+-]{0,64}+[0-9])"
        r"""(?<=(?i:password|passwd|secret|token|api_key|apikey)\x20?[=:]\x20?["']?)"""
        r"[A-Za-z0-9_/+-]{8,}+)"
    ),
}
# Every pattern requires one of these, so texts that contain none can be skipped.
_PREFILTER_PATTERN = r"[0-9@]|AKIA"
_CONTEXT_CHARS = 80


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid_ip = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", is_valid_ip)
        .when(kind == "card", length(digits).between(16, 19) & passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def find_mentions(texts_df: DataFrame) -> DataFrame:
    """Return the valid matches in each `text` as `key`, `kind`, `value`, `start`, `end`, `before`.

    Matches are leftmost and don't overlap within a kind. A match that fails validation is dropped
    without a retry. Offsets are zero-based code points, with `end` exclusive. `before` is the text
    immediately preceding the match. Candidates that overlap a seed entity are dropped. Rows with
    the same key are deduplicated.
    """
    text = col("text")

    def extract_matches(kind: str, pattern: str) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0).alias("value")
        matches = when(
            text.rlike(pattern), arrays_zip(split(text, pattern).alias("gap"), values)
        )
        return struct(lit(kind).alias("kind"), matches.alias("found"))

    gap = col("match.gap")
    value = col("match.value")
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    mentions_df = (
        texts_df.filter(text.rlike(_PREFILTER_PATTERN))
        .select(
            "key",
            inline(
                array(*(extract_matches(*item) for item in IDENTIFIER_PATTERNS.items()))
            ),
        )
        .select("key", "kind", posexplode("found").alias("number", "match"))
        .filter(value.isNotNull())
        .select(
            "key",
            "kind",
            "number",
            value.alias("value"),
            (length(gap) + length(value)).alias("advance"),
            right(gap, lit(_CONTEXT_CHARS)).alias("before"),
        )
        # Shuffle once for the distinct and all later windows. Each key covers only a single text.
        .repartition("key")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )
    return _drop_overlapping_candidates(
        mentions_df.select("key", "kind", "value", "start", "end", "before")
    )


def _drop_overlapping_candidates(mentions_df: DataFrame) -> DataFrame:
    is_seed = col("kind") != CANDIDATE_KIND
    start = col("start")
    end = col("end")
    key_window = Window.partitionBy("key")
    prev_seed_end = F.max(when(is_seed, end)).over(key_window.orderBy(start))
    next_seed_start = F.min(when(is_seed, start)).over(key_window.orderBy(start.desc()))
    overlaps_seed = ((prev_seed_end > start) | (next_seed_start < end)).eqNullSafe(True)
    return (
        mentions_df.withColumn("kept", is_seed | ~overlaps_seed)
        .filter("kept")
        .drop("kept")
    )
