"""Benchmark decontamination using spaced seeds, which tolerate word substitutions. No Python runs on the executors.

A *mask* such as ``11101011`` hashes the tokens at its 1 positions and ignores those at its 0 positions. The masks are
chosen so that, for any placement of substitutions in an overlap, at least one mask avoids them all (Kucherov et al.,
"Multiseed lossless filtration", 2005). A matching seed aligns a document with a benchmark item, and the candidate is
verified by comparing the surrounding tokens. Items too short for these masks are hashed in full with an all-ones mask.

The full corpus is never shuffled. Its seeds are prefiltered with a size-capped Bloom filter of the benchmark seeds, and
only those that pass reach the join, each with a small context of surrounding tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    pack_rows,
    materialize,
)

# Maximum size of the Bloom filter table, in 64-bit words.
MAX_FILTER_WORDS = 1 << 22

_FILTER_BITS_PER_SEED = 4

# In scripts written without spaces, each character plus its combining marks is one token. The same applies to the
# characters shared between Japanese scripts.
_UNSPACED_SCRIPTS = """Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet
    Javanese Balinese""".split()
_SHARED_SCRIPT_CHARS = r"\u3006\u3031-\u3035\u30fc\uff70\uff9e\uff9f"
_SCRIPT_CLASSES = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
# These characters are all above U+0DFF, so checking the range first skips the script lookup for other text.
_UNSPACED_CHAR_CLASS = (
    rf"[[^\x00-\u0dff]&&[\p{{L}}\p{{N}}]&&[{_SCRIPT_CLASSES}{_SHARED_SCRIPT_CHARS}]]"
)
_TOKEN_PATTERN = rf"{_UNSPACED_CHAR_CLASS}\p{{M}}*|[[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED_CHAR_CLASS}]]+"


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Items too short for that must match in full. Items with fewer than ``min_tokens`` tokens are looked up by a hash of
    all their tokens instead of by the ``masks``. Raises ``ValueError`` if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "110100111")
    min_tokens: int = 9

    def __post_init__(self) -> None:
        for mismatches in combinations(range(self.window), self.substitutions):
            placements = (
                (mask, shift)
                for mask in self.masks
                for shift in range(self.window - len(mask) + 1)
            )
            if not any(
                all(
                    shift + offset not in mismatches for offset in _mask_positions(mask)
                )
                for mask, shift in placements
            ):
                raise ValueError(f"the masks miss substitutions at {mismatches}")
        if min(map(len, self.masks)) > self.min_tokens or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "masks must begin and end with 1, and one must fit into the shortest item"
            )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _mask_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _build_seed_masks(benchmark: DataFrame, scheme: SeedScheme) -> list[str]:
    """Return the scheme's masks, followed by an all-ones mask for each distinct item length below ``min_tokens``."""
    lengths = benchmark.select(F.size(_tokenize_text()).alias("length"))
    short_lengths = lengths.filter(
        F.col("length").between(1, scheme.min_tokens - 1)
    ).distinct()
    return [*scheme.masks, *sorted("1" * row.length for row in short_lengths.collect())]


def _generate_seeds(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    scheme: SeedScheme,
    masks: Sequence[str],
) -> DataFrame:
    """Return one row per position and ``mask``, with its ``seed``, token hash ``context`` and the text's ``length``."""
    # Pad with nulls, which never compare equal, so that a window can extend past either end of a text.
    padding = F.array_repeat(F.lit(None).cast("bigint"), scheme.window)
    tokens = F.concat(
        padding, F.transform(_tokenize_text(), lambda token: F.xxhash64(token)), padding
    )
    # The explode stops the optimizer from repeating the tokenization for each reference to the column.
    tokenized_df = df.select(
        *passthrough_cols, F.explode(F.array(tokens)).alias("tokens")
    )

    length = F.size("tokens") - 2 * scheme.window
    min_mask_length = min(map(len, masks))
    positions = F.sequence(
        F.lit(scheme.window), length + scheme.window - min_mask_length
    )
    positions_df = tokenized_df.filter(length >= min_mask_length).withColumn(
        "at", F.explode(positions)
    )
    masked_df = positions_df.withColumn(
        "mask", F.explode(F.lit(list(range(len(masks)))))
    )
    seed_exprs = [
        F.when(
            F.col("mask") == mask_index,
            F.xxhash64(
                "mask",
                *(
                    F.get("tokens", F.col("at") + offset)
                    for offset in _mask_positions(mask)
                ),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    span = F.get(F.lit([len(mask) for mask in masks]), "mask")
    return masked_df.filter(F.col("at") + span <= length + scheme.window).select(
        *passthrough_cols,
        "mask",
        (span == length).alias("whole"),
        length.alias("length"),
        (F.col("at") - scheme.window).alias("position"),
        F.coalesce(*seed_exprs, F.lit(0)).alias("seed"),
        F.slice(
            "tokens", F.col("at") - scheme.lead + 1, scheme.lead + scheme.window
        ).alias("context"),
    )


def _prefilter_seeds(seeds: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Filter ``seeds`` with a Bloom filter built from ``seed_index``. The result may include false positives."""
    word_index = F.pmod(
        F.shiftright("seed", 6 * _FILTER_BITS_PER_SEED),
        F.lit(min(seed_index.count() + 1, MAX_FILTER_WORDS)),
    )
    single_bits = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright("seed", 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(_FILTER_BITS_PER_SEED)
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = seed_index.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _max_matching_tokens(scheme: SeedScheme) -> Column:
    """Return the maximum number of matching tokens in any window of the document and item contexts."""
    match_flags = F.zip_with(
        "context",
        "item_context",
        lambda doc_token, item_token: F.when(doc_token == item_token, 1).otherwise(0),
    )

    def max_window_matches(flags: Column) -> Column:
        windows = (
            F.slice(flags, start + 1, scheme.window) for start in range(scheme.lead + 1)
        )
        return F.array_max(
            F.array(*(F.size(F.array_remove(window, 0)) for window in windows))
        )

    return F.transform(F.array(match_flags), max_window_matches)[0]


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Return one row per document with a verified hit, with a join hint for joining on the document key."""
    required_matches = F.least(
        F.col("length"), F.lit(scheme.window - scheme.substitutions)
    ).alias("needed")
    masks = _build_seed_masks(benchmark, scheme)
    is_spaced_mask = F.col("mask") < len(scheme.masks)
    mask_applies = F.when(
        F.col("length") >= scheme.min_tokens, is_spaced_mask
    ).otherwise(~is_spaced_mask & F.col("whole"))
    item_seeds = _generate_seeds(
        benchmark.select("item_id", "text"), ["item_id"], scheme, masks
    ).filter(mask_applies)
    # Deduplicate passages shared by several items, such as a prompt template.
    passages = item_seeds.groupBy(
        "seed", F.col("context").alias("item_context"), required_matches
    )
    seed_index = materialize(
        passages.agg(F.min("item_id").alias("item_id")), "benchmark-seeds"
    )

    doc_seeds = _generate_seeds(
        docs.select(*document_key(), "text"), DOCUMENT_KEY, scheme, masks
    )
    candidates = _prefilter_seeds(doc_seeds, seed_index).join(
        broadcast_if_small(seed_index, 8 * F.size("item_context") + 80), "seed"
    )
    hits_by_doc = candidates.filter(
        _max_matching_tokens(scheme) >= F.col("needed")
    ).groupBy(*DOCUMENT_KEY)
    overlaps = hits_by_doc.agg(
        F.min("item_id").alias("benchmark_item"),
        F.min("position").alias("first_hit"),
        F.max("position").alias("last_hit"),
    )
    return broadcast_if_small(materialize(overlaps, "overlaps"), 80)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``(doc_id, contaminated, benchmark_item, first_hit, last_hit)`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tokens are lowercased runs of letters and digits, so
    matching ignores case, punctuation and layout. In scripts without spaces, each character is a token. For a
    contaminated document, the result holds the smallest overlapping ``item_id`` and the token positions of the first
    and last verified seeds.

    Documents and items without tokens never match, and long texts are not truncated. There is no minimum item length: a
    single-word item flags every document containing that word. An empty benchmark flags nothing. Rows with null or
    duplicate ids are each evaluated on their own text, and other columns are ignored.
    """
    joined_df = docs.select(*document_key(), "doc_id").join(
        _find_overlaps(docs, benchmark, scheme), DOCUMENT_KEY, "left"
    )
    contaminated = F.col("first_hit").isNotNull().alias("contaminated")
    return joined_df.select(
        "doc_id", contaminated, "benchmark_item", "first_hit", "last_hit"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` does not flag, preserving all columns."""
    return (
        pack_rows(docs)
        .join(_find_overlaps(docs, benchmark, scheme), DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )
