"""License detection by TF-IDF cosine similarity to templates, with inheritance from the nearest license file."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from everwas.llm.frames import (
    bind_once,
    persist_shared,
    row_key,
    aggregate_for_skew_join,
)
from everwas.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from everwas.plans.scratch import checkpoint_to_parquet, work_area

UNRECOGNISED_LICENSE = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?$"
)

_ROW_KEY_COLUMNS = ["row_id", "row_hash"]
# Any line without letters or digits, such as a blank comment line, counts as a paragraph break.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) +(?=\p{Lu})"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings: (license, text) templates, a lowercase regex they all match, and the minimum cosine similarity."""

    templates: Sequence[tuple[str, str]] = TEMPLATES
    cues: str = LICENSE_KEYWORD_PATTERN
    threshold: float = 0.55


def scan_licenses(
    files: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Detect the license of each file, given `doc_id`, `path` and `text` columns.

    Each sentence, each paragraph and the full text are compared with the templates. `own_licenses` lists all
    matches, `own_license` is the best match and `score` is its cosine similarity. A license grant outranks a bare
    "all rights reserved", and ties are broken by name. `license` is `own_license`, falling back to the nearest
    license file in the same or an ancestor directory. `license_path` is the file the license came from.

    An unrecognised license file resolves to `NOASSERTION` and overrides those in ancestor directories. Null or
    empty text has no `own_license`, a null path inherits nothing, and unknown values are null. Duplicate rows
    are preserved, and other columns are dropped.
    """
    keyed = files.select("doc_id", "path", "text").withColumns(
        dict(zip(_ROW_KEY_COLUMNS, row_key()))
    )
    with work_area(files.sparkSession):
        candidate_files = keyed.filter(F.lower("text").rlike(config.cues))
        passages = candidate_files.select(
            *_ROW_KEY_COLUMNS,
            F.explode(_extract_candidate_passages(F.col("text"), config)).alias(
                "passage"
            )
        )
        passages = checkpoint_to_parquet(
            passages.withColumn("digest", F.unhex(F.md5("passage")))
        )
        matches = checkpoint_to_parquet(
            _find_best_matches(passages.select("digest", "passage").distinct(), config)
        )
        sort_key = F.struct(
            F.col("license") == ALL_RIGHTS_RESERVED, -F.col("score"), "license"
        )
        detected_licenses = (
            passages.join(matches, "digest")
            .groupBy(*_ROW_KEY_COLUMNS)
            .agg(
                F.min_by("license", sort_key).alias("own_license"),
                F.min_by("score", sort_key).alias("score"),
                F.sort_array(F.collect_set("license")).alias("own_licenses"),
            )
        )
        return persist_shared(
            _inherit_directory_licenses(
                checkpoint_to_parquet(
                    keyed.drop("text")
                    .join(detected_licenses, _ROW_KEY_COLUMNS, "left")
                    .drop(*_ROW_KEY_COLUMNS)
                )
            )
        )


def _extract_candidate_passages(text: Column, config: LicenseScanConfig) -> Column:
    candidates = F.concat(
        F.split(text, _SENTENCE_BREAK), F.split(text, _PARAGRAPH_BREAK), F.array(text)
    )
    lowercased = F.transform(candidates, lambda passage: F.lower(passage))
    return F.array_distinct(
        F.filter(lowercased, lambda passage: passage.rlike(config.cues))
    )


def _term_frequencies(passage: Column) -> Column:
    """Return each distinct unigram and bigram as `term`, with its sublinear term frequency as `frequency`."""
    normalised = F.regexp_replace(
        F.replace(F.lower(passage), F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\.0\b",
        "",
    )
    expanded = F.regexp_replace(normalised, r"(\b|(?<=gpl))v\.? ?(?=\d)", " version ")
    words = F.regexp_extract_all(expanded, F.lit(r"\p{L}+|\d+"), 0)

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
        return F.sort_array(
            F.concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))
        )

    def count_terms(terms: Column) -> Column:
        def build_entries(run_ends: Column) -> Column:
            def build_entry(run_end: Column, index: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
                return F.struct(
                    F.get(terms, run_end).alias("term"),
                    (1 + F.log(count)).alias("frequency"),
                )

            return F.transform(run_ends, build_entry)

        last_indices = F.transform(
            terms,
            lambda term, index: F.when(
                ~term.eqNullSafe(F.get(terms, index + 1)), index
            ),
        )
        return bind_once(
            F.filter(last_indices, lambda index: index.isNotNull()), build_entries
        )

    return bind_once(bind_once(words, add_bigrams), count_terms)


def _build_template_index(spark: SparkSession, config: LicenseScanConfig) -> DataFrame:
    """Build an inverted index with each term's IDF across licenses and its L2-normalised weight per template."""
    licenses, texts = zip(*config.templates)
    templates = pa.table(
        {"template": range(len(licenses)), "license": licenses, "text": texts}
    )
    terms = spark.createDataFrame(templates).select(
        "template", "license", F.inline(_term_frequencies(F.col("text")))
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weighted = terms.withColumn("idf", _idf(doc_frequency, config)).withColumn(
        "weight", F.col("frequency") * F.col("idf")
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    normalised = weighted.withColumn("weight", F.col("weight") / l2_norm)
    return normalised.groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "license", "weight")).alias("postings")
    )


def _idf(doc_frequency: Column, config: LicenseScanConfig) -> Column:
    return F.log1p(
        len({license_id for license_id, _ in config.templates}) / doc_frequency
    )


def _find_best_matches(passages: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Return each distinct passage's most similar license if it meets the threshold, using sparse dot products."""
    terms = passages.select("digest", F.inline(_term_frequencies(F.col("passage"))))
    terms = terms.join(
        F.broadcast(_build_template_index(passages.sparkSession, config)),
        "term",
        "left",
    )
    terms = terms.withColumn(
        "own", F.col("frequency") * F.coalesce("idf", _idf(F.lit(1), config))
    )
    # A posting with a null template yields the passage's dot product with itself (its squared norm).
    self_posting = F.expr(
        "array(struct(bigint(NULL) AS template, string(NULL) AS license, own AS weight))"
    )
    postings = terms.select(
        "digest",
        "own",
        F.inline(F.coalesce(F.concat("postings", self_posting), self_posting)),
    )
    dot_product = F.expr("round(sum(own * weight), 9) AS product")
    dot_products = postings.groupBy("digest", "template", "license").agg(dot_product)
    best_matches = dot_products.groupBy("digest").agg(
        F.expr(
            "min(struct(-product AS negated, license)) FILTER (WHERE template IS NOT NULL)"
        ).alias("best"),
        F.expr("sqrt(max(product) FILTER (WHERE template IS NULL))").alias("length"),
    )
    scored = best_matches.select(
        "digest",
        "best.license",
        F.round(-F.col("best.negated") / F.col("length"), 6).alias("score"),
    )
    return scored.filter(F.col("score") >= config.threshold)


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve inherited licenses once per directory by joining its ancestors to directories with a license file."""
    segments = F.split("path", "/")
    directory_segments = F.filter(
        F.slice(segments, 1, F.size(segments) - 1), lambda name: ~name.isin("", ".")
    )
    files = files.withColumn("directory", directory_segments)

    declared_license = F.coalesce("own_license", F.lit(UNRECOGNISED_LICENSE)).alias(
        "license"
    )
    sort_key = F.struct(
        F.col("own_license").isNull(),
        F.col("own_license") == ALL_RIGHTS_RESERVED,
        -F.col("score"),
        "path",
        declared_license,
    )
    directory_licenses = aggregate_for_skew_join(
        files.filter(F.col("path").rlike(LICENSE_FILE_PATTERN)).withColumnRenamed(
            "directory", "ancestor"
        ),
        "ancestor",
        F.min_by(F.struct(declared_license, "path"), sort_key).alias("grant"),
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestor = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    ).alias("ancestor")
    ancestor_licenses = (
        files.select("directory")
        .dropna()
        .distinct()
        .select("directory", ancestor)
        .join(directory_licenses, "ancestor")
    )
    nearest_licenses = aggregate_for_skew_join(
        ancestor_licenses,
        "directory",
        F.max_by("grant", F.size("ancestor")).alias("grant"),
    )
    return files.join(nearest_licenses, "directory", "left").select(
        "doc_id",
        "path",
        F.coalesce("own_license", "grant.license").alias("license"),
        F.when(F.col("own_license").isNull(), F.col("grant.path"))
        .otherwise(F.col("path"))
        .alias("license_path"),
        "own_license",
        "score",
        F.coalesce("own_licenses", F.array()).alias("own_licenses"),
    )
