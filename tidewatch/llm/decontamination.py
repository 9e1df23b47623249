"""Detect exact and edited copies of benchmark items in a training corpus using n-gram seeding and local alignment.

A seed is a word n-gram of a benchmark item. It is rare if few other items contain it. Every item keeps its rarest
seeds, plus its common seeds when they form the item's body rather than boilerplate instructions. Wherever two seeds
of an item occur close together in a document, Smith-Waterman aligns the item with the surrounding passage. The
unaligned remainder is aligned again to find clauses that a paraphrase has reordered. Alignment alone distinguishes
a common phrase from a leak, so a document's result never depends on other documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidewatch.llm.alignment import MATCH, disjoint_alignments
from tidewatch.llm.arrays import to_list_array, pack_binary, rolling_hashes
from tidewatch.llm.bloom import BloomFilter, bloom_anti_join
from tidewatch.llm.tables import select_id_and_text, stage
from tidewatch.llm.words import TokenizedTexts, split_batches
from tidewatch.operators.skew import salted_join

_RARE_SEED_MAX_ITEMS = 16
_FILTER_WORDS_PER_SEED = 16
_MOVE_COST = 2
_LEAK_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "row_key", "item_key", "start", "end")
        ),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a benchmark leak.

    A passage is a leak if it scores at least ``min_score`` times the score of an exact copy, or if a single alignment
    scores at least as much as ``sure_words`` matching words. A match scores 2, and a substitution, insertion or
    deletion costs 1. A reordered clause must score at least as much as ``clause_words`` matches and incurs a penalty
    of 2.

    Text shared by many items counts as an item's body if it covers at least ``body_share`` of its words. Below that,
    it is treated as boilerplate instructions, which are not a leak on their own. Set it to 0 to disable this filter.
    """

    seed_words: int = 3
    min_score: float = 0.5
    sure_words: int = 13
    clause_words: int = 4
    body_share: float = 2 / 3


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find the benchmark items (``item_id, text``) contained in each document.

    Returns ``doc_id, row_key, item_id, score, start, end``. Words are runs of letters and digits, ignoring case,
    accents, apostrophes and invisible characters. ``score`` is 1 for an exact copy. ``start`` and ``end`` are the word
    offsets of the best passage, with ties going to the earliest. ``row_key`` distinguishes rows that share an id.

    Texts are never truncated; those that are null or shorter than a seed match nothing. Null ids are passed through,
    duplicate rows in either input count once, and other columns are ignored. Either input may be empty.
    """
    keyed_items = benchmark.select("item_id", col("text").cast("string")).withColumn(
        "item_key", xxhash64("text")
    )
    items = (
        keyed_items.drop("item_id")
        .distinct()
        .mapInArrow(
            lambda batches: _read_items(batches, rule),
            "item_key long, words binary, seeds array<long>",
        )
    )
    items = stage(items, "benchmark-items")
    seeds = stage(_distinctive_seeds(items, rule), "benchmark-seeds")

    texts = select_id_and_text(documents).withColumn("row_key", _row_key())
    seed_filter = BloomFilter.of(seeds, col("seed"), _FILTER_WORDS_PER_SEED)
    hits = texts.drop("doc_id").mapInArrow(
        lambda batches: _scan_seed_hits(batches, seed_filter, rule),
        "row_key long, seed long, place int",
    )
    candidates = stage(
        _find_candidates(stage(hits, "seed-hits"), seeds, items), "suspects"
    )

    candidate_texts = texts.where(
        BloomFilter.of(candidates, col("row_key")).passes(col("row_key"))
    )
    leaks = candidate_texts.join(candidates.hint("merge"), "row_key").mapInArrow(
        lambda batches: _align_candidates(batches, rule),
        "doc_id long, row_key long, item_key long, start long, end long, score double",
    )
    leaks = salted_join(
        stage(leaks, "leaks"),
        keyed_items.select("item_key", "item_id").distinct(),
        "item_key",
        by="row_key",
    )
    return leaks.select(
        "doc_id", "row_key", "item_id", "score", "start", "end"
    ).distinct()


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` for each row, plus the ``item_id, score`` of its top-scoring leak.

    Ties go to the smaller item id. Uncontaminated rows have a null ``item_id`` and a score of 0.
    """
    top_item = min_by("item_id", struct(-col("score"), "item_id")).alias("item_id")
    leak_stats = leaks.groupBy("row_key").agg(
        count("*").alias("n_items"), top_item, F.max("score").alias("score")
    )
    report = (
        select_id_and_text(documents)
        .select("doc_id", _row_key().alias("row_key"))
        .join(leak_stats, "row_key", "left")
    )
    report = report.fillna(0, ["n_items", "score"])
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "score",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows that contain a leak, preserving all columns."""
    contaminated_keys = stage(
        leaks.select(struct("doc_id", "row_key").alias("row")), "leaked-rows"
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key")
    )
    return bloom_anti_join(documents, join_key, contaminated_keys)


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD")), "ß", "ss"
    )
    stripped = pc.replace_substring_regex(casefolded, r"[\pM\p{Cf}'’]+", "")
    return words.subdivided(pc.replace_substring_regex(stripped, r"[^\pL\pN]+", " "))


def _read_items(
    batches: Iterable[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = _normalize_words(batch["text"])
        hashes, (starts, bounds) = words.hashes(), words.windows(rule.seed_words)
        seeds = to_list_array(
            rolling_hashes(hashes, rule.seed_words)[starts].view(np.int64), bounds
        )
        yield pa.record_batch(
            {
                "item_key": batch["item_key"],
                "words": pack_binary(hashes, words.bounds),
                "seeds": seeds,
            }
        )


def _distinctive_seeds(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``item_key, reach, seed``, excluding boilerplate seeds. ``is_only`` flags an item's only rare seed."""
    seeds = items.select(
        "item_key",
        size("seeds").alias("reach"),
        posexplode("seeds").alias("start", "seed"),
    )
    item_counts = seeds.groupBy("seed").agg(count_distinct("item_key").alias("items"))
    seeds_with_counts = salted_join(seeds, item_counts, "seed", by="item_key")

    item_window = Window.partitionBy("item_key")
    is_shared = col("items") > _RARE_SEED_MAX_ITEMS
    preceding_window = item_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Seeds overlap, so count only the words not already covered by the previous shared seed.
    gap = col("start") - F.max(when(is_shared, col("start"))).over(preceding_window)
    seed_stats = seeds_with_counts.withColumns(
        {
            "is_rare": ~is_shared | (col("items") == F.min("items").over(item_window)),
            "shared_words": when(is_shared, least(gap, lit(rule.seed_words))).otherwise(
                0
            ),
        }
    )
    shared_fraction = F.sum("shared_words").over(item_window) / (
        col("reach") + rule.seed_words - 1
    )
    rare_seed = when(col("is_rare"), col("seed"))
    flagged_seeds = seed_stats.withColumns(
        {
            "is_kept": col("is_rare") | (shared_fraction >= rule.body_share),
            "is_only": col("is_rare")
            & (
                F.min(rare_seed).over(item_window) == F.max(rare_seed).over(item_window)
            ),
        }
    )
    return (
        flagged_seeds.where("is_kept")
        .select("item_key", "reach", "seed", "is_only")
        .distinct()
    )


def _scan_seed_hits(
    batches: Iterable[pa.RecordBatch], seed_filter: BloomFilter, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = _normalize_words(batch["text"])
        hashes = words.hashes()
        starts = words.windows(rule.seed_words)[0]
        ngrams = rolling_hashes(hashes, rule.seed_words)
        starts = starts[seed_filter.may_hold(ngrams[starts])]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(rows),
                "seed": ngrams[starts].view(np.int64),
                "place": (starts - words.bounds[rows]).astype(np.int32),
            }
        )


def _find_candidates(hits: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``row_key`` and candidate ``items`` (words and hit positions) for each row with nearby seed hits."""
    item_hits = salted_join(hits, seeds, "seed", by="row_key").groupBy(
        "row_key", "item_key", "reach"
    )
    item_hits = item_hits.agg(
        sort_array(collect_set("place")).alias("places"),
        bool_or("is_only").alias("has_only"),
    )

    def is_candidate_hit(position: Column, index: Column) -> Column:
        min_distance = least(
            position - get("places", index - 1), get("places", index + 1) - position
        )
        return col("has_only") | (min_distance <= col("reach"))

    pairs = item_hits.select(
        "row_key", "item_key", F.filter("places", is_candidate_hit).alias("places")
    )
    pairs = stage(pairs.where(size("places") > 0), "seed-pairs")
    pairs_with_words = salted_join(
        pairs, items.select("item_key", "words"), "item_key", by="row_key"
    )
    return pairs_with_words.groupBy("row_key").agg(
        collect_list(struct("item_key", "words", "places")).alias("items")
    )


def _align_candidates(
    batches: Iterable[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words, leaks = _normalize_words(batch["text"]), []
        texts = np.split(words.hashes(), words.bounds[1:-1])
        for row, text in zip(
            batch.select(["doc_id", "row_key", "items"]).to_pylist(), texts
        ):
            for item in row.pop("items"):
                if leak := _best_leak(
                    np.frombuffer(item["words"], np.uint64),
                    text,
                    np.array(item["places"]),
                    rule,
                ):
                    leaks.append({**row, "item_key": item["item_key"], **leak})
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


def _best_leak(
    item: np.ndarray, text: np.ndarray, positions: np.ndarray, rule: LeakRule
) -> dict | None:
    """Align the item with the passage around each cluster of seed hits and return the top-scoring leak, if any."""
    best = None
    best_total = 0
    threshold = MATCH * rule.min_score * len(item)
    min_clause_score = min(
        MATCH * rule.clause_words, MATCH * rule.sure_words, threshold
    )
    for cluster in np.split(
        positions, 1 + np.flatnonzero(np.diff(positions) > 2 * len(item))
    ):
        offset = max(int(cluster[0]) - 2 * len(item), 0)
        if alignments := list(
            disjoint_alignments(
                item, text[offset : cluster[-1] + 2 * len(item)], min_clause_score
            )
        ):
            scores, starts, ends = zip(*alignments)
            total = sum(scores) - _MOVE_COST * (len(scores) - 1)
            if total > best_total and (
                total >= threshold or scores[0] >= MATCH * rule.sure_words
            ):
                best = {
                    "start": offset + min(starts),
                    "end": offset + max(ends),
                    "score": total / (MATCH * len(item)),
                }
                best_total = total
    return best
