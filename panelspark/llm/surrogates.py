"""Pseudonymize PII with keyed surrogates of the same type, using only Spark's built-in functions.

Mentions are normalized to *entities*, so different formats of one phone number map to the same entity.
Each surrogate is generated from an HMAC of its entity. A candidate that collides with a real entity in the
corpus, an unchanged capitalized word, or another surrogate is rejected and regenerated. The mapping is
therefore consistent across documents and one-to-one, and a surrogate cannot be reversed or verified without
the key. Given names come from small pools, so they alone may be replaced by other real names in the corpus.
"""

import hashlib
import itertools
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, with_pushdown_barrier, alias_columns
from panelspark.llm.documents import (
    document_key,
    nest_row,
    unnest_row,
    join_document_results,
)
from panelspark.llm.entities import (
    NAME_KIND,
    NAME_ENTITY_PATTERN,
    has_valid_checksum,
    fields,
    iban_check_digits,
    luhn_check_digit,
    build_mention_pattern,
    parse_mention,
    extract_separators,
    extract_alphanumerics,
)
from panelspark.llm.groups import salted_join
from panelspark.llm.person_names import (
    GIVEN_NAMES,
    CAPITALIZED_WORD_PATTERN,
    NamePools,
    normalize_word,
    classify_name_words,
)
from panelspark.operators.skew import lookup_join
from panelspark.runtime import scratch_table, repartition_small_scan


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Maps each regex character class to its replacement characters. Vowels have their own classes so that
# generated names are pronounceable. The last class is the fallback for letters of all other scripts.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "י"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "ち"),
    r"\p{IsKatakana}": _char_range("カ", "チ"),
    r"\p{IsHangul}": _char_range("가", "갛"),
    r"\p{IsHan}": _char_range("一", "丿"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_ALPHABETS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}
# Final letters that could make a generated name look like it has a suffix, and their replacements.
# Suffixes are appended after the collision check, which would miss "Tuka" colliding with "Tuk" + "a".
_ENDING_LETTERS = "aoivkавнαη"
_STEM_LETTERS = "uuentуклει"
_NUMBER_KINDS = ("card", "iban", "national_id", "phone")
# After this many failed attempts the format grows by one character, so every entity eventually gets a surrogate.
_DRAWS_PER_WIDTH = 8
# Likewise, a given name grows by one hyphenated part, as in "Anna-Lisa".
_DRAWS_PER_PART = 4


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as lowercase hex."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _normalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form of a value, so that formatting variants compare equal."""
    normalized_number = F.lower(F.array_join(extract_alphanumerics(value), ""))
    return (
        F.when(kind == "secret", value)
        .when(kind.isin(*_NUMBER_KINDS), normalized_number)
        .otherwise(F.lower(value))
    )


def _randomize_characters(
    template: Column, digest: Column, alphabets: Mapping[str, str]
) -> Column:
    """Replace each letter and digit in ``template`` with a pseudorandom character from its alphabet."""

    def randomize_char(char: Column, position: Column) -> Column:
        hash_value = F.xxhash64(digest, position)
        choices = [
            F.when(
                char.rlike(char_class),
                F.substring(
                    F.lit(alphabet),
                    F.pmod(hash_value, len(alphabet)).cast("int") + 1,
                    1,
                ),
            )
            for char_class, alphabet in alphabets.items()
        ]
        return F.coalesce(*choices, char)

    return F.array_join(
        F.transform(F.regexp_extract_all(template, F.lit("(?s)."), 0), randomize_char),
        "",
    )


def _to_name_stem(name: Column) -> Column:
    last_char = F.translate(F.right(name, F.lit(1)), _ENDING_LETTERS, _STEM_LETTERS)
    return F.concat(F.left(name, F.length(name) - 1), last_char)


def _is_given_name() -> Column:
    """Check whether ``entity`` is a given name, which is encoded as ``<pool>:<name>``."""
    return (F.col("kind") == NAME_KIND) & F.col("entity").contains(":")


def _pick_given_name(
    pool: Column, digest: Column, pools: NamePools, num_parts: int
) -> Column:
    pool_names = F.from_json(
        F.lit(json.dumps(pools, default=list)), "map<string, array<string>>"
    )[pool]
    indexes = [
        F.pmod(F.xxhash64(digest, F.lit(part)), F.array_size(pool_names)).cast("int")
        for part in range(num_parts)
    ]
    return F.lower(F.concat_ws("-", *[pool_names[index] for index in indexes]))


def _generate_surrogates(
    entities: DataFrame, key: bytes, attempt: int, pools: NamePools
) -> DataFrame:
    """Generate this attempt's candidate ``surrogate`` for each ``kind`` and ``entity``."""
    kind, entity, digest, randomized = map(F.col, ("kind", "entity", "digest", "drawn"))
    extra_width = attempt // _DRAWS_PER_WIDTH
    template = F.lower(
        F.concat(
            F.repeat(
                F.coalesce(F.get(extract_alphanumerics(entity), 0), F.lit("0")),
                extra_width,
            ),
            entity,
        )
    )
    is_hex = kind.isin("secret", "ipv6", "mac") & template.rlike(r"\A[0-9a-f:-]+\z")
    randomized_expr = F.when(
        is_hex, _randomize_characters(template, digest, _HEX_ALPHABETS)
    ).otherwise(_randomize_characters(template, digest, ALPHABETS))
    octets = [
        F.pmod(F.xxhash64(digest, F.lit(index)), 254 if index else 223) + 1
        for index in range(4 + extra_width)
    ]
    card = F.concat(entity.substr(1, 1), F.substr(randomized, F.lit(3)))
    account = F.substr(randomized, F.lit(5))
    given_name = _pick_given_name(
        F.substring_index(entity, ":", 1), digest, pools, 1 + attempt // _DRAWS_PER_PART
    )
    surrogate = (
        F.when(kind == "ipv4", F.concat_ws(".", *octets))
        .when(kind == "card", F.concat(card, luhn_check_digit(card)))
        .when(
            kind == "iban",
            F.concat(
                entity.substr(1, 2),
                iban_check_digits(entity.substr(1, 2), account),
                account,
            ),
        )
        .when(_is_given_name(), given_name)
        .when(kind == NAME_KIND, _to_name_stem(randomized))
        .otherwise(randomized)
    )
    entity_hmac = hmac_sha256(key, F.concat_ws("\n", F.lit(attempt), kind, entity))
    hashed_df = entities.select(
        "kind", "entity", with_pushdown_barrier(entity_hmac.alias("digest"))
    )
    return hashed_df.withColumn("drawn", randomized_expr).select(
        "kind", "entity", surrogate.alias("surrogate")
    )


def assign_surrogates(
    entities: DataFrame,
    key: bytes,
    reserved: Sequence[str] = (),
    pools: NamePools = GIVEN_NAMES,
    excluded_values: DataFrame | None = None,
) -> DataFrame:
    """Add a ``surrogate`` to distinct ``kind`` and ``entity`` pairs, retrying until no collisions remain.

    Within a kind, surrogates are unique and never equal an entity or a value in ``excluded_values``.
    A given name never maps to itself, and no other surrogate is a prefix of a ``reserved`` word.
    """
    prefixes = sorted(
        {word[:length] for word in reserved for length in range(1, len(word) + 1)}
    )
    matches_original = normalize_word(F.col("surrogate")) == normalize_word(
        F.substring_index("entity", ":", -1)
    )
    is_reserved = F.array_contains(
        F.split(F.lit(" ".join(prefixes)), " "), F.col("surrogate")
    )
    is_reserved = F.when(_is_given_name(), matches_original).otherwise(is_reserved)
    real_values = (
        entities
        if excluded_values is None
        else entities.union(excluded_values).distinct()
    )
    real_values = real_values.select("kind", F.lower("entity").alias("surrogate"))
    # Values already in use have a null entity, so they rank ahead of any candidate that collides with them.
    candidate_rank = F.row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("entity"))
    )
    pending_df, assigned_dfs = entities, []
    for attempt in itertools.count():
        used_values = reduce(
            DataFrame.union, [df.drop("entity") for df in assigned_dfs], real_values
        )
        candidates = _generate_surrogates(pending_df, key, attempt, pools).unionByName(
            used_values, allowMissingColumns=True
        )
        attempt_df = scratch_table(
            candidates.withColumn("won", (candidate_rank == 1) & ~is_reserved).where(
                "entity IS NOT NULL"
            )
        )
        assigned_dfs.append(attempt_df.where("won").drop("won"))
        pending_df = attempt_df.where("NOT won")
        if not pending_df.count():
            return reduce(DataFrame.union, assigned_dfs)


def _match_formatting(value: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the case of ``value`` and, where compatible, its punctuation."""

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    cased_chars = F.zip_with(
        extract_alphanumerics(value), extract_alphanumerics(surrogate), match_case
    )
    formatted = F.array_join(
        F.zip_with(
            extract_separators(value),
            cased_chars,
            lambda sep, x: F.concat_ws("", sep, x),
        ),
        "",
    )
    capitalized = F.array_join(F.transform(F.split(surrogate, "-"), F.initcap), "-")
    name_cased = F.when(value == F.upper(value), F.upper(surrogate)).otherwise(
        capitalized
    )
    fallback = F.when(value.rlike(r"\A\p{Lu}"), name_cased).otherwise(surrogate)
    can_copy_format = (
        (
            F.size(extract_alphanumerics(value))
            == F.size(extract_alphanumerics(surrogate))
        )
        & (F.col("kind") != "ipv4")
        & ~_is_given_name()
    )
    return F.when(can_copy_format, formatted).otherwise(fallback)


def _extract_name_parts(words: DataFrame) -> DataFrame:
    """Return the words classified as names, with their parsed fields and ``entity``. Given names are replaced whole."""
    word, pool = F.col("word"), F.col("pool")
    parts = words.where("is_name").select(
        "*", F.inline(F.array(fields(word, NAME_ENTITY_PATTERN)))
    )
    value = F.when(pool.isNull(), F.col("value")).otherwise(word)
    tail = F.when(pool.isNull(), F.col("tail")).otherwise("")
    entity = F.concat_ws(":", pool, F.lower(value))
    return parts.select(
        "mention",
        "place",
        "kind",
        "lead",
        *alias_columns(value=value, tail=tail, entity=entity),
    )


def _unchanged_words(words: DataFrame) -> DataFrame:
    """Return values that surrogate names must avoid: each non-name word and its stem, since a suffix may be appended."""
    forms = F.array("word", fields(F.col("word"), NAME_ENTITY_PATTERN)["value"])
    return words.where("NOT is_name").select(F.lit(NAME_KIND), F.explode(forms))


def _replace_matches(text: Column, pattern: Column, changes: Column) -> Column:
    """Replace selected matches in ``text``. ``changes`` lists each match's ``number`` and ``new`` text, in order."""

    def apply_changes(segments: Column) -> Column:
        def build_chunk(previous_number: Column, change: Column) -> Column:
            last_index = F.coalesce(2 * change["number"], F.array_size(segments) - 2)
            return F.concat_ws(
                "",
                F.transform(
                    F.sequence(2 * previous_number + 2, last_index),
                    lambda i: segments[i],
                ),
                change["new"],
            )

        return F.concat_ws(
            "", F.zip_with(F.array_prepend(changes["number"], -1), changes, build_chunk)
        )

    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    # Bind the segments to a lambda argument so they are evaluated once rather than once per change.
    return F.transform(
        F.array(F.flatten(F.zip_with(gaps, matches, lambda gap, x: F.array(gap, x)))),
        apply_changes,
    )[0]


def _rewrite_mentions(parts: DataFrame) -> DataFrame:
    """Return each mention with its ``new`` text and ``replacements``. A part with a null ``place`` is the whole mention."""
    new_part = F.concat(
        "lead", _match_formatting(F.col("value"), F.col("surrogate")), "tail"
    )
    change = F.struct(*alias_columns(number=F.col("place"), new=new_part), "kind")
    changes = F.col("changes")
    mentions = parts.groupBy("mention").agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )
    rewritten_span = _replace_matches(
        F.col("mention"), F.lit(CAPITALIZED_WORD_PATTERN), changes
    )
    new_text = F.when(changes[0]["number"].isNull(), changes[0]["new"]).otherwise(
        rewritten_span
    )
    replacements = F.transform(
        changes,
        lambda change: F.struct(
            *alias_columns(kind=change["kind"], surrogate=change["new"])
        ),
    )
    return mentions.select(
        "mention", *alias_columns(new=new_text, replacements=replacements)
    )


def replace_entities(
    docs: DataFrame,
    key: bytes | str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    given_names: NamePools = GIVEN_NAMES,
) -> DataFrame:
    """Pseudonymize names, email and network addresses, phone, card, account and ID numbers, and secrets in ``docs``.

    A name detected in any document is replaced in all of them; see ``person_names``. A given name is
    replaced by another from its pool in ``given_names``, or from the pool inferred from its title and script.
    Other values keep their script, case, punctuation and length. Country codes, top-level domains
    and surname suffixes are preserved, and card and account numbers get valid check digits. Surrogates
    are deterministic for a given key and corpus. The key appears in query plans, and detected values remain
    in the scratch directory until the application ends, so treat both as being as sensitive as the corpus.

    Returns every input row with ``n_entities`` and ``replacements`` (the ``kind`` and ``surrogate`` of
    each mention in order, never the original value), overwriting existing columns of those names. Texts
    without entities, including null and empty ones, are unchanged. Texts of any length are scanned in full.
    IDs may be null or duplicated, and duplicate rows get the same result. Empty input returns no rows.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    key = key.encode() if isinstance(key, str) else key
    pattern = build_mention_pattern(given_names)
    rows = nest_row(
        repartition_small_scan(docs),
        document=document_key(id_column, text_column),
        text=column(text_column),
    )
    exploded_matches = F.posexplode(F.regexp_extract_all("text", pattern, 0)).alias(
        "number", "mention"
    )
    mentions = scratch_table(rows.select("document", exploded_matches))
    distinct_mentions = scratch_table(
        mentions.groupBy("mention")
        .count()
        .withColumn("shape", parse_mention(F.col("mention")))
    )

    kind, value = F.col("kind"), F.col("value")
    parsed_mentions = distinct_mentions.select("mention", "shape.*").where(
        kind.isNotNull() & has_valid_checksum(kind, value)
    )
    words = classify_name_words(
        distinct_mentions.where("shape IS NULL").drop("shape"), rows, given_names
    )
    parts = _extract_name_parts(words).unionByName(
        parsed_mentions.withColumn("entity", _normalize_entity(kind, value)),
        allowMissingColumns=True,
    )
    entities = scratch_table(parts.select("kind", "entity").distinct())
    reserved_names = [name.lower() for pool in given_names.values() for name in pool]
    surrogates = assign_surrogates(
        entities, key, reserved_names, given_names, _unchanged_words(words)
    )
    rewritten_mentions = _rewrite_mentions(
        salted_join(parts, surrogates, ["kind", "entity"], "mention")
    )

    sorted_changes = F.sort_array(
        F.collect_set(F.struct("number", "new", "replacements"))
    )
    changes = F.col("changes")
    changes_by_document = (
        lookup_join(mentions, rewritten_mentions, ["mention"])
        .groupBy("document")
        .agg(sorted_changes.alias("changes"))
    )
    replacements = F.coalesce(F.flatten(changes["replacements"]), F.array())
    output_columns = {
        text_column: F.when(changes.isNull(), F.col("text")).otherwise(
            _replace_matches(F.col("text"), pattern, changes)
        ),
        "n_entities": F.size(replacements),
        "replacements": replacements,
    }
    return unnest_row(join_document_results(rows, changes_by_document), output_columns)
