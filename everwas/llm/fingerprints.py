"""Threshold-scaled sketches (FracMinHash; Irber et al., 2022), using only built-in Spark functions.

A sketch keeps every shingle hash in the lowest `1 / scale` of the hash range. All texts therefore sample the same
shingles, and sketch size grows with text length: the union of two sketches is the sketch of both texts, and
containment can be estimated for a short text against one thousands of times its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas.llm.frames import bind_once, safe_divide, split_words
from everwas.plans.sizes import get_shuffle_partitions

_MIN_DOC_ID = -(2**63)
# Id ranges vary in size, so assign several to each partition to reduce skew.
_RANGES_PER_PARTITION = 16


def fingerprint(text: Column, width: int = 5, scale: int = 8) -> Column:
    """Return a struct of a `sketch` (sorted hashes of lowercased `width`-word shingles) and a `digest` of all words.

    A text shorter than `width` words yields one shingle, and a null or blank text yields none. The digest
    distinguishes texts that are too short to have a hash below the threshold.
    """

    def fingerprint_words(words: Column) -> Column:
        start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))

        def hash_shingle(first_word: Column, index: Column) -> Column:
            return F.xxhash64(
                first_word,
                *(F.get(words, index + offset) for offset in range(1, width)),
            )

        sampled_hashes = F.filter(
            F.transform(start_words, hash_shingle),
            lambda hash_value: hash_value <= _MIN_DOC_ID + 2**64 // scale - 1,
        )
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.sort_array(F.array_distinct(sampled_hashes)).alias("sketch"),
        )

    return bind_once(split_words(F.lower(text)), fingerprint_words)


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints: 1 if digests match, else 0 if both sketches are empty."""
    union_size = F.size(F.array_union(left["sketch"], right["sketch"]))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        safe_divide(_count_shared_hashes(left, right), union_size)
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles in `reference`: 1 if digests match, else 0 for an empty sketch."""
    return F.when(query["digest"] == reference["digest"], 1.0).otherwise(
        safe_divide(_count_shared_hashes(query, reference), F.size(query["sketch"]))
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two fingerprints by taking the union of their sketches. The digest is null unless both digests match."""
    sketch = F.sort_array(F.array_union(left["sketch"], right["sketch"]))
    return F.struct(
        F.when(left["digest"] == right["digest"], left["digest"]).alias("digest"),
        sketch.alias("sketch"),
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as `digest:hash,hash,...` in hexadecimal."""
    hashes = F.array_join(
        F.transform(fingerprint_col["sketch"], lambda hash_value: F.hex(hash_value)),
        ",",
    )
    return F.concat(
        F.coalesce(F.hex(fingerprint_col["digest"]), F.lit("")), F.lit(":"), hashes
    )


def with_next_document(docs: DataFrame, width: int = 5, scale: int = 8) -> DataFrame:
    """Return each row's `doc_id`, `text` and `fingerprint`, plus `next_text` and `next_fingerprint` in id order.

    The last document wraps around to the first. Null texts are treated as empty, null ids sort first, and ties
    are broken by text. Other columns are dropped. Ids are split into ranges at sampled boundaries, and each
    boundary row is replicated to the previous range, so texts are shuffled once without a single-partition window.
    """
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_DOC_ID))
    df = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        position.alias("position"),
    )
    sample_size = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    sampled_positions = (
        df.select("position")
        .orderBy(F.xxhash64("position"))
        .limit(sample_size)
        .union(df.agg(F.min("position")))
    )
    range_starts = sorted(
        {row.position for row in sampled_positions.dropna().collect()}
    ) or [_MIN_DOC_ID]

    bounds = F.from_json(F.lit(str(range_starts)), "array<long>")
    df = df.withColumn(
        "own_range", _binary_search_floor(bounds, len(range_starts), F.col("position"))
    )
    previous_range = F.pmod(F.col("own_range") - 1, F.lit(len(range_starts)))
    is_range_start = F.col("position") == F.get(bounds, F.col("own_range"))
    ranges = F.when(is_range_start, F.array("own_range", previous_range)).otherwise(
        F.array("own_range")
    )
    partitioned_df = df.select(
        "doc_id", "text", F.posexplode(ranges).alias("visiting", "range")
    ).repartition("range")

    window = Window.partitionBy("range").orderBy("visiting", "doc_id", "text")
    return (
        partitioned_df.withColumn(
            "fingerprint", fingerprint(F.col("text"), width, scale)
        )
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(window)
                for name in ("text", "fingerprint")
            }
        )
        .filter("visiting = 0")
        .drop("visiting", "range")
    )


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left["sketch"], right["sketch"]))


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    """Return the index of the last element less than or equal to `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(size.bit_length()))]), F.lit(0), advance
    )
