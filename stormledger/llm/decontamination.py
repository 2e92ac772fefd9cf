"""Finding and removing benchmark text in training documents, with built-in functions only.

Texts are normalised to words: runs of ASCII letters and digits and of any other than ASCII characters,
with A to Z in lower case. The hashes of the benchmark's windows of words are broadcast as a set, and
every window of every document is looked up in it in one pass of generated code. Each hit is verified by
a join on its words, so a clash of hashes cannot remove anything. Only the verified hits are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import (
    join_findings,
    identity,
    text_or_empty,
    with_text,
    without,
)
from stormledger.llm.expressions import (
    array_sum,
    indices,
    concat_replacing_spans,
    merge_spans,
    span,
)
from stormledger.operators.joins import Dimension
from stormledger.operators.ordering import number_rows
from stormledger.operators.tables import union_all, make_unique_column_name
from stormledger.workspace import materialize, materialize_with_metric

# The ASCII characters other than letters and digits. Java matches a list of them faster than it does ranges.
SEPARATORS = "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
WINDOW_WORDS = 10

# The most hashes that are broadcast at once, which take 64 MB as rows.
HASHES_PER_SCAN = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit`, `items` and `contaminated`, given a benchmark of `item_id` and `text`.

    A window is any `window_words` consecutive words of an item, or all words of a shorter one. A word is
    hit if it lies in an occurrence of a window. `hit_spans` are the maximal runs of such words, and
    `items` the distinct ids of the items concerned, in order.

    Null and empty texts have no words, so such documents are clean and such items match nothing. An item
    without an id hits words but is not listed. Every row is judged on its own text. The documents are
    scanned once for every `HASHES_PER_SCAN` windows of the benchmark; at any size, only hits leave the scan.
    """
    name = make_unique_column_name(docs, "hits")
    hits = _find_benchmark_matches(docs, benchmark, window_words)
    found = join_findings(
        docs, hits.select("identity", F.struct("hit_spans", "items")), name
    )
    spans, items = (
        F.coalesce(F.col(name)[field], F.array()) for field in ("hit_spans", "items")
    )
    results = {
        "n_words": F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint"),
        "hit_spans": spans,
        "n_hit": array_sum(F.transform(spans, lambda run: run["end"] - run["start"])),
        "items": items,
        "contaminated": F.size(spans) > 0,
    }
    return found.withColumns(results).drop(name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, unchanged."""
    return without(
        docs, _find_benchmark_matches(docs, benchmark, window_words).select("identity")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, without the words that `find_contamination` hits and the punctuation and space after those."""
    spans = make_unique_column_name(docs, "hits")
    found = join_findings(
        docs,
        _find_benchmark_matches(docs, benchmark, window_words).select(
            "identity", "hit_spans"
        ),
        spans,
    )
    pieces = F.regexp_extract_all(
        "text", F.lit(f"[{SEPARATORS}]*{WORD}[{SEPARATORS}]*"), 0
    )
    return with_text(
        found,
        F.when(
            F.col(spans).isNotNull(), concat_replacing_spans(pieces, F.col(spans), "")
        ),
    ).drop(spans)


def normalised_words(text: Column) -> Column:
    # `lower` is many times faster than `translate`, but would also change letters beyond ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def window_hash(words: Column, start: Column, length: Column, longest: int) -> Column:
    """The hash of `length` words, without a copy of them. Places beyond that are null, which the hash skips."""
    return F.xxhash64(
        *(
            F.when(length > offset, F.get(words, start + offset))
            for offset in range(longest)
        )
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """The `identity`, `hit_spans` and `items` of each contaminated document."""
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    windows = Dimension.of(_benchmark_windows(benchmark, window_words))
    whole_hash = window_hash(F.col("window"), F.lit(0), F.size("window"), window_words)
    slices = _batch_hashes(windows.rows.select(whole_hash.alias("hash")).distinct())
    lengths = sorted(windows.rows.agg(F.collect_set(F.size("window"))).first()[0]) or [
        window_words
    ]

    def looked_up(hashes: DataFrame) -> DataFrame:
        scanned = _document_windows(docs, lengths).join(
            F.broadcast(hashes), "hash", "left_semi"
        )
        # Being generated keeps the words of a window from being cut out before its hash has been looked up.
        window = F.explode(
            F.array(F.slice("words", F.col("start") + 1, "length"))
        ).alias("window")
        return scanned.select("identity", "start", window)

    if len(slices) == 1 and windows.is_small:
        candidates = looked_up(*slices)
    else:
        # Stored, so that one slice is broadcast at a time and the search for hot windows needs no further scan.
        candidates = union_all(materialize(looked_up(hashes)) for hashes in slices)
    verified = windows.join(candidates, "window")
    gathered = verified.groupBy("identity").agg(
        F.collect_set(span(F.col("start"), F.col("start") + F.size("window"))).alias(
            "spans"
        ),
        F.collect_set("items").alias("items"),
    )
    items = F.sort_array(F.array_distinct(F.flatten("items")))
    return gathered.select(
        "identity", merge_spans(F.col("spans")).alias("hit_spans"), items.alias("items")
    )


def _batch_hashes(hashes: DataFrame) -> list[DataFrame]:
    """Distinct hashes as tables of at most `HASHES_PER_SCAN` each."""
    stored, count = materialize_with_metric(hashes, F.count("*"))
    if count <= HASHES_PER_SCAN:
        return [stored]
    numbered = number_rows(stored, ["hash"])
    firsts = range(1, count + 1, HASHES_PER_SCAN)
    return [
        numbered.filter(F.col("row_no").between(n, n + HASHES_PER_SCAN - 1)).select(
            "hash"
        )
        for n in firsts
    ]


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", normalised_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    windows = items.withColumn("start", start).groupBy(
        F.slice("words", "start", window_words).alias("window")
    )
    return windows.agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    return (
        docs.select(
            identity().alias("identity"),
            normalised_words(text_or_empty()).alias("words"),
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("start", F.explode(indices(F.size(words) - length + 1)))
        .withColumn("hash", window_hash(words, start, length, max(lengths)))
    )
