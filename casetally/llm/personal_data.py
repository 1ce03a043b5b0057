"""Detect personal data (PII) by bootstrapped contextual extraction, using only Spark SQL functions.

As in Snowball (Agichtein and Gravano, 2000), seed entities induce *patterns*: here the one or two
preceding words, with their punctuation. Patterns and the *instances* they match form a bipartite
graph. A pattern's confidence is the average confidence of its instances, and an instance's
confidence is derived from the patterns that match it. Confidence thus propagates from patterns to
identifiers of unknown formats, and from those to further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    pmod,
    product,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from casetally.llm.identifiers import CANDIDATE_KIND, find_mentions
from casetally.llm.rows import text_digest, unpack_row, pack_row
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.sources.workspace import materialize

# A word and its trailing separator. "+" and "(" are excluded as they may start a phone number.
_WORD_PATTERN = r"\p{L}++[^\p{L}\p{N}+(]{1,8}+"
_CONTEXT_PATTERNS = (
    rf"(?<!\p{{L}})({_WORD_PATTERN})",
    rf"(?<!\p{{L}})({_WORD_PATTERN}{_WORD_PATTERN})",
)
# Contexts are counted only if they share a hash bucket with a pattern. This bounds the broadcast.
_FILTER_BUCKETS = 2**21
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the maximum number of bootstrap iterations.

    A pattern needs `min_instances` distinct known instances and a confidence of `min_confidence`.
    At least `min_specificity` of all its occurrences in the corpus must be followed by an
    identifier, which rules out generic contexts like "of the".
    """

    iterations: int = 3
    min_instances: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.05


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`: the `start`, `end`, `kind` and `confidence` of each PII match in `text`.

    Seeds are the valid email, ip, card, phone and secret matches, plus any identifiers in the
    `value` column of `known`. Discovered and known identifiers have the kind `identifier` and are
    marked wherever they occur. Spans are sorted by position; see `find_mentions`.

    Null or empty text has no spans. Duplicate rows get the same spans, and null ids are allowed.
    Each text is scanned in full by a single task, however long it is. Empty input returns an empty
    DataFrame. Other columns are preserved, and an existing `spans` column is replaced.
    """
    key = text_digest(concat_ws(" ", "doc_id", "text")).alias("key")
    mentions = materialize(find_mentions(docs.select(key, "text")), "mentions")
    is_seed = col("kind") != CANDIDATE_KIND
    seeds = mentions.filter(is_seed).select("value")
    if known is not None:
        seeds = seeds.unionByName(known.select("value").dropna())

    instances = score_instances(
        _build_pattern_graph(docs, mentions, settings), seeds, settings
    )
    discovered = join_spread(mentions.filter(~is_seed), instances, ["value"], "inner")
    span = struct("start", "end", "kind", "confidence")
    spans = (
        mentions.filter(is_seed)
        .withColumn("confidence", lit(1.0))
        .unionByName(discovered)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    annotated = join_small_lookup(
        docs.select(pack_row(), key), materialize(spans, "personal-data"), ["key"]
    )
    return unpack_row(
        annotated.withColumn("spans", coalesce("spans", array())), "spans"
    )


def score_instances(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return `value` and `confidence` for the seeds and all instances of accepted patterns.

    `graph` has one row per distinct (`pattern`, `value`) pair.
    """
    seeds = materialize(seeds.distinct().withColumn("confidence", lit(1.0)), "seeds")
    instances, total = seeds, float(seeds.count())
    for _ in range(settings.iterations):
        patterns = (
            join_spread(graph, instances, ["value"])
            .groupBy("pattern")
            # Smooth with one negative pseudo-count so that low-support patterns are not certain.
            .agg(
                (F.sum("confidence") / (count("*") + 1)).alias("trust"),
                count("confidence").alias("known"),
            )
            .filter(col("known") >= settings.min_instances)
            .filter(col("trust") >= settings.min_confidence)
        )
        propagated = (
            join_spread(graph, materialize(patterns, "patterns"), ["pattern"], "inner")
            .select("value", col("trust").alias("confidence"))
            .unionByName(seeds)
            .groupBy("value")
            .agg((1 - product(1 - col("confidence"))).alias("confidence"))
        )
        instances = materialize(propagated, "instances")
        previous_total = total
        total = instances.agg(F.sum("confidence")).first()[0] or 0.0
        if total - previous_total < 0.01:
            break
    return instances


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct (`pattern`, `value`) edges for patterns with enough support and specificity."""
    left_contexts = (
        regexp_extract(lower("before"), rf"{regex}\z", 1) for regex in _CONTEXT_PATTERNS
    )
    edges = (
        mentions.select(explode(array(*left_contexts)).alias("pattern"), "value")
        .filter(col("pattern") != "")
        .groupBy("pattern", "value")
        .agg(count("*").alias("mentions"))
    )
    edges = materialize(edges, "contexts")
    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("values"), F.sum("mentions").alias("filled")
    )
    pattern_stats = materialize(
        pattern_stats.filter(col("values") >= settings.min_instances), "varied-contexts"
    )

    # Use a lookahead so that consecutive word pairs can overlap.
    all_matches = (
        regexp_extract_all("text", lit(f"(?={regex})"), 1)
        for regex in _CONTEXT_PATTERNS
    )
    contexts = docs.select(lower("text").alias("text")).select(
        explode(concat(*all_matches)).alias("pattern")
    )
    bucket = pmod(F.hash("pattern"), lit(_FILTER_BUCKETS)).alias("bucket")
    specific_patterns = (
        contexts.select("pattern", bucket)
        .join(broadcast(pattern_stats.select(bucket).distinct()), "bucket", "semi")
        .groupBy("pattern")
        .count()
        .join(pattern_stats, "pattern")
        .filter(col("filled") >= settings.min_specificity * col("count"))
        .select("pattern")
    )
    graph = join_spread(
        edges, materialize(specific_patterns, "specific-contexts"), ["pattern"], "semi"
    )
    return materialize(graph.drop("mentions"), "pattern-graph")


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Apply `redact_spans` to the matches of `find_personal_data`, keeping all rows and columns."""
    annotated = find_personal_data(docs.select(pack_row(), "doc_id", "text"), **options)
    redacted = redact_spans(annotated.drop("doc_id"))
    return unpack_row(
        redacted.select(col("row").withField("text", col("text")).alias("row"))
    )


def redact_spans(annotated: DataFrame) -> DataFrame:
    """Replace each of the sorted `spans` in `text` with a placeholder for its kind, e.g. <EMAIL>.

    Overlapping spans are merged and use the kind of the first. Null text, text without spans and
    all other columns are unchanged. Runtime is linear in the text length.
    """
    text, spans, chunks, ends = map(col, ("row.text", "row.spans", "chunks", "ends"))

    # Indexing into UTF-8 scans from the start, so slice each gap from only the chunks it covers.
    def slice_text(start: Column, end: Column) -> Column:
        chunk_ids = sequence(floor(start / _CHUNK_CHARS), floor(end / _CHUNK_CHARS))
        chunk_text = array_join(
            transform(chunk_ids, lambda i: get(chunks, i.cast("int"))), ""
        )
        return substr(chunk_text, start % _CHUNK_CHARS + 1, end - start)

    # The span at `index` overlaps no earlier span if `index` spans have ended by its start.
    def render_span(span: Column, index: Column) -> Column:
        gap = slice_text(ends[index], span["start"])
        gap_with_placeholder = concat(gap, lit("<"), upper(span["kind"]), lit(">"))
        return when(ends[index] <= span["start"], gap_with_placeholder)

    has_spans = size(spans) > 0
    chunk_regex = lit(f"(?s).{{1,{_CHUNK_CHARS}}}+")
    prepared = annotated.select(pack_row()).withColumns(
        {
            "chunks": when(has_spans, regexp_extract_all(text, chunk_regex, 0)),
            "ends": array_prepend(sort_array(spans["end"]), 0),
        }
    )
    tail = slice_text(element_at(ends, -1), length(text))
    redacted = concat(array_join(transform(spans, render_span), ""), tail)
    output_text = when(has_spans, redacted).otherwise(text)
    return unpack_row(
        prepared.select(col("row").withField("text", output_text).alias("row"))
    )
