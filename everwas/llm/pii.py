"""Pseudonymise PII and secrets with keyed surrogates, using only built-in Spark functions.

An entity is a kind plus a value normalised for separators and case, so differently formatted mentions resolve to
the same entity. Each entity gets one surrogate, which is formatted to match each mention. Names keep their gender
and script, and a name part mentioned on its own gets the same replacement as it does in the full name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas.llm import pii_patterns as patterns
from everwas.llm.frames import bind_once, lookup_sorted, with_struct_fields
from everwas.llm.surrogates import NAME_KINDS, candidate

_MAX_ATTEMPTS = 36
# Sentinel entity index for original values, which are reserved so they are never assigned as surrogates.
_NO_OWNER = -1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace entities in the full `text`, adding `n_entities` (entity count) and `kinds` (each mention's kind).

    Within a document, a surrogate never equals another entity's surrogate or any original value. Collisions are
    retried, with `[kind-number]` as the final fallback. Unless it is retried, a value gets the same surrogate
    in every document. The key appears in query plans, so treat event logs as equally sensitive.

    Null text and text without entities are unchanged. Rows are processed independently without a shuffle,
    so duplicates get the same text. A text with n mentions, such as a server log, takes O(n log n) time.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = F.col("text")
    unchanged = _build_result_struct(text, F.lit(0), F.array().cast("array<string>"))
    replaced = bind_once(
        _extract_name_parts(text), lambda name_parts: _replace(text, name_parts, key)
    )
    has_entity = text.rlike(
        patterns.with_word_boundaries(
            patterns.ANY_IDENTIFIER_PATTERN, patterns.PERSON_PATTERN
        )
    )
    return with_struct_fields(
        docs,
        bind_once(
            has_entity, lambda found: F.when(found, replaced).otherwise(unchanged)
        ),
    )


def _build_result_struct(text: Column, entity_count: Column, kinds: Column) -> Column:
    return F.struct(
        text.alias("text"),
        entity_count.cast("long").alias("n_entities"),
        kinds.alias("kinds"),
    )


def _extract_name_parts(text: Column) -> Column:
    """Return the sorted `words` of all full names in the text and their `kinds`. A word's first occurrence sorts last."""

    def infer_gender(
        words: Column, female_terms: list[str], male_terms: list[str]
    ) -> Column:
        def contains_any(terms: list[str]) -> Column:
            return F.arrays_overlap(words, F.split(F.lit(" ".join(terms)), " "))

        return F.when(contains_any(female_terms), "female").when(
            contains_any(male_terms), "male"
        )

    def parse_full_name(words: Column) -> Column:
        names = F.filter(words, lambda word: ~word.isin(patterns.TITLES))

        def classify_part(word: Column, index: Column) -> Column:
            name_gender = infer_gender(
                F.array(word),
                patterns.get_pool_names("female"),
                patterns.get_pool_names("male"),
            )
            given_name_kind = F.coalesce(
                infer_gender(words, patterns.FEMALE_TITLES, patterns.MALE_TITLES),
                name_gender,
                F.lit("given"),
            )
            kind = F.when(index < F.size(names) - 1, given_name_kind).otherwise(
                "surname"
            )
            return F.struct(word.alias("word"), kind.alias("kind"))

        return F.transform(names, classify_part)

    full_names = F.array_distinct(
        F.regexp_extract_all(
            text, F.lit(patterns.with_word_boundaries(patterns.PERSON_PATTERN)), 0
        )
    )
    name_parts = F.flatten(
        F.transform(
            full_names,
            lambda full_name: bind_once(F.split(full_name, r"\.? "), parse_full_name),
        )
    )
    sorted_parts = F.sort_array(
        F.transform(
            name_parts,
            lambda part, index: F.struct(part["word"], -index, part.alias("part")),
        )
    )
    return bind_once(
        sorted_parts["part"],
        lambda parts: F.struct(
            parts["word"].alias("words"), parts["kind"].alias("kinds")
        ),
    )


def _replace(text: Column, name_parts: Column, key: str) -> Column:
    pattern = F.when(
        F.size(name_parts["words"]) > 0,
        patterns.with_word_boundaries(
            patterns.ANY_IDENTIFIER_PATTERN, patterns.NAME_PATTERN
        ),
    )
    pattern = pattern.otherwise(
        patterns.with_word_boundaries(patterns.ANY_IDENTIFIER_PATTERN)
    )

    def rewrite_text(mentions: Column, entities: Column, surrogates: Column) -> Column:
        def render_mention(mention: Column) -> Column:
            surrogate = lookup_sorted(entities, surrogates, mention["entity"])
            replacement = bind_once(
                surrogate, lambda surrogate: _format_surrogate(mention, surrogate)
            )
            return F.when(mention["kind"].isNull(), mention["body"]).otherwise(
                replacement
            )

        new_text = _interleave(
            F.split(text, pattern), F.transform(mentions, render_mention)
        )
        return _build_result_struct(
            new_text,
            F.size(entities),
            F.filter(mentions["kind"], lambda kind: kind.isNotNull()),
        )

    def replace_mentions(mentions: Column) -> Column:
        entities = F.sort_array(
            F.array_distinct(
                F.filter(mentions["entity"], lambda entity: entity.isNotNull())
            )
        )
        return bind_once(
            entities,
            lambda bound_entities: bind_once(
                _assign_surrogates(bound_entities, key),
                lambda surrogates: rewrite_text(mentions, bound_entities, surrogates),
            ),
        )

    matches = F.regexp_extract_all(text, pattern, 0)
    return bind_once(
        F.transform(matches, lambda match: _parse_mention(match, name_parts)),
        replace_mentions,
    )


def _parse_mention(match: Column, name_parts: Column) -> Column:
    """Parse a match into a mention. `entity` is its space-separated kind and symbols, or null for a non-name word."""

    def build_mention(
        kind: Column, prefix: Column, body: Column, suffix: Column
    ) -> Column:
        return F.struct(
            kind.alias("kind"),
            prefix.alias("lead"),
            body.alias("body"),
            suffix.alias("tail"),
        )

    def parse_identifier(identifier: patterns.IdentifierPattern) -> Column:
        anchored_pattern = f"^{identifier.pattern}$"
        groups = (
            F.regexp_extract(match, anchored_pattern, group) for group in (1, 2, 3)
        )
        return F.when(
            match.rlike(anchored_pattern),
            build_mention(F.lit(identifier.kind), *groups),
        )

    def with_entity(mention: Column) -> Column:
        kind, body = mention["kind"], mention["body"]
        value = F.array_join(F.regexp_extract_all(body, _symbol_pattern(kind), 0), " ")
        value = F.when(kind.isin(NAME_KINDS), value).otherwise(F.lower(value))
        return mention.withField("entity", F.concat(kind, F.lit(" "), value))

    name_mention = build_mention(
        lookup_sorted(name_parts["words"], name_parts["kinds"], match),
        F.lit(""),
        match,
        F.lit(""),
    )
    return bind_once(
        F.coalesce(*map(parse_identifier, patterns.IDENTIFIER_PATTERNS), name_mention),
        with_entity,
    )


def _symbol_pattern(kind: Column) -> Column:
    return (
        F.when(kind.isin(NAME_KINDS), ".+")
        .when(kind == "ipv4", r"\d+")
        .otherwise(r"[\p{L}\p{N}]")
    )


def _assign_surrogates(entities: Column, key: str) -> Column:
    """Assign a surrogate to each entity, generating all candidates at once and retrying those that collide."""
    originals = F.transform(
        entities, lambda entity: F.regexp_replace(entity, r"^\S+ ", "")
    )

    def assign_missing(assigned: Column, attempt: Column) -> Column:
        def generate_candidate(entity: Column) -> Column:
            return F.array_join(
                candidate(key, entity[0], F.slice(entity, 2, F.size(entity)), attempt),
                " ",
            )

        def build_entity_claim(surrogate: Column, index: Column) -> Column:
            value = F.coalesce(
                surrogate,
                bind_once(F.split(F.get(entities, index), " "), generate_candidate),
            )
            return _build_claim(value, surrogate.isNull(), index)

        reserved = F.transform(
            originals, lambda value: _build_claim(value, F.lit(False), F.lit(_NO_OWNER))
        )
        resolved = bind_once(
            F.sort_array(F.concat(reserved, F.transform(assigned, build_entity_claim))),
            _resolve_claims,
        )
        return F.when(
            F.exists(assigned, lambda surrogate: surrogate.isNull()), resolved
        ).otherwise(assigned)

    def apply_fallback(surrogate: Column, index: Column) -> Column:
        kind = F.substring_index(F.get(entities, index), " ", 1)
        return F.coalesce(surrogate, F.format_string("[%s-%d]", kind, index))

    initial_surrogates = F.transform(entities, lambda _: F.lit(None).cast("string"))
    return F.transform(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_ATTEMPTS - 1)),
            initial_surrogates,
            assign_missing,
        ),
        apply_fallback,
    )


def _build_claim(value: Column, is_new: Column, entity_index: Column) -> Column:
    """Build an entity's claim on a value. For the same value, existing claims sort before new ones."""
    return F.struct(
        value.alias("value"), is_new.alias("is_new"), entity_index.alias("place")
    )


def _resolve_claims(claims: Column) -> Column:
    """Given sorted claims, return each entity's value if it holds the first claim on that value, otherwise null."""

    def resolve_claim(claim: Column, index: Column) -> Column:
        is_first = ~claim["value"].eqNullSafe(F.get(claims, index - 1)["value"])
        return F.struct(
            claim["place"].alias("place"),
            F.when(is_first, claim["value"]).alias("value"),
        )

    return F.sort_array(
        F.filter(
            F.transform(claims, resolve_claim),
            lambda result: result["place"] != _NO_OWNER,
        )
    )["value"]


def _format_surrogate(mention: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's separators and letter case."""
    kind, body = mention["kind"], mention["body"]

    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original == F.lower(original), replacement).otherwise(
            F.upper(replacement)
        )

    symbols = F.zip_with(
        F.regexp_extract_all(body, _symbol_pattern(kind), 0),
        F.split(surrogate, " "),
        match_case,
    )
    use_verbatim = kind.isin(NAME_KINDS) | surrogate.startswith("[")
    new_body = F.when(use_verbatim, surrogate).otherwise(
        _interleave(F.split(body, _symbol_pattern(kind)), symbols)
    )
    return F.concat(mention["lead"], new_body, mention["tail"])


def _interleave(separators: Column, parts: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators, parts, lambda separator, part: F.concat_ws("", separator, part)
        ),
        "",
    )
