"""Replace personal data (PII) with keyed surrogates of the same type, using only DataFrame functions.

1. Detect mentions with regular expressions. A name found once in a document is also replaced where it appears alone.
2. Normalise mentions to entities, so that every spelling of an entity gets the same surrogate across documents.
3. Generate a candidate surrogate from each entity's HMAC. If it collides with a real entity in the corpus or with
   another entity's surrogate, reject it and retry. This keeps distinct entities distinct.
4. Rewrite each mention in its original format. Only documents with mentions are shuffled for this step.

This is pseudonymisation. Anyone with the key can test guesses, and the intermediate tables in the shared directory
contain the original entities, so treat both as being as sensitive as the input.
"""

import hashlib
import itertools
from collections.abc import Callable, Sequence
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm import names
from glidepath.llm.identifiers import (
    IDENTIFIERS,
    UNSPACED_SCRIPT_CHARACTER,
    WORD_CHARACTER,
    Identifier,
    interleave_strings,
)
from glidepath.llm.names import SCRIPTS, Script
from glidepath.operators.rows import evaluate_once, latest
from glidepath.storage.scratch import materialise

# Spark redacts a config value from its logs if the key contains "secret".
KEY_SETTING = "spark.glidepath.surrogates.secret"

_NAME_KIND = "name"
_ENTITY_KEY = ["kind", "value"]

# After this many collisions, assume the identifier's format is exhausted and lengthen its surrogates by a character.
_ATTEMPTS_PER_LENGTH = 8

# No mention starts at a space or inside a lowercase word followed by another word. That covers most prose, and
# ruling it out first is much cheaper than trying every pattern at those positions.
_NOT_PLAIN_PROSE = r"(?! )(?!\p{Ll}{1,24}+[,.]? \p{L})"


def _dispatch_by_kind(
    kind: Column, identifier_fn: Callable[[Identifier], Column], name_expr: Column
) -> Column:
    result = F.when(kind == _NAME_KIND, name_expr)
    for identifier in IDENTIFIERS:
        result = result.when(kind == identifier.name, identifier_fn(identifier))
    return result


def _build_mention_pattern(name_words: Column) -> Column:
    """Build a per-document regex matching any identifier or detected name word, including its uppercase form."""
    words = F.concat(name_words["word"], F.transform(name_words["word"], F.upper))
    identifier_pattern = "|".join(
        f"(?:{identifier.pattern})" for identifier in IDENTIFIERS
    )
    alternatives = F.concat_ws(
        "|", F.lit(identifier_pattern), F.sort_array(words, asc=False)
    )
    start = f"(?:(?<!{WORD_CHARACTER})|(?=[+({UNSPACED_SCRIPT_CHARACTER}]))"
    end = f"(?:(?!{WORD_CHARACTER})|(?<={UNSPACED_SCRIPT_CHARACTER}))"
    return F.concat(
        F.lit(f"{_NOT_PLAIN_PROSE}{start}(?:"), alternatives, F.lit(f"){end}")
    )


def _detect_mentions(df: DataFrame, text: str, scripts: Sequence[Script]) -> DataFrame:
    """Add `people` and `mentions` columns, plus a unique join `key` for rows that have mentions."""
    with_people = evaluate_once(
        df, "people", names.extract_name_words(F.col(text), scripts)
    )
    with_mentions = evaluate_once(
        with_people,
        "mentions",
        F.regexp_extract_all(text, _build_mention_pattern(F.col("people")), 0),
    )
    return with_mentions.withColumn(
        "key", F.when(F.size("mentions") > 0, F.monotonically_increasing_id())
    )


def _parse_mentions(with_mentions: DataFrame) -> DataFrame:
    """Explode to one row per mention, with `key`, `place`, `kind`, `lead`, `body`, `value` and, for names, `role`.

    Each mention is split into a prefix (`lead`) and a `body`. `value` is null if the body fails its checksum.
    """
    mention, kind = F.col("mention"), F.col("kind")
    kind_cases = [
        F.when(mention.rlike(f"^(?:{identifier.pattern})$"), identifier.name)
        for identifier in IDENTIFIERS
    ]
    prefix = _dispatch_by_kind(
        kind,
        lambda identifier: F.regexp_extract(mention, f"^{identifier.lead}", 0),
        F.lit(""),
    )
    roles = F.filter("people", lambda name_word: name_word["word"] == mention)["role"]
    canonical_value = _dispatch_by_kind(
        kind, lambda identifier: identifier.canonical(F.col("body")), F.lower("body")
    )
    return (
        with_mentions.select(
            "key", "people", F.posexplode("mentions").alias("place", "mention")
        )
        .withColumn("kind", F.coalesce(*kind_cases, F.lit(_NAME_KIND)))
        .withColumn("lead", prefix)
        .withColumn("body", F.substr(mention, F.length("lead") + 1))
        .withColumns(
            {
                "value": canonical_value,
                "role": F.when(kind == _NAME_KIND, F.array_min(roles)),
            }
        )
        .drop("mention", "people")
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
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


def _derive_key(entities: DataFrame) -> bytes:
    """Derive a deterministic key from the entities that cannot be computed without knowing all of them."""
    digest = F.sha2(F.concat_ws(":", *_ENTITY_KEY), 256)
    parts = (
        F.bit_xor(F.conv(F.substring(digest, 1 + 15 * part, 15), 16, 10).cast("bigint"))
        for part in range(4)
    )
    return repr(tuple(entities.agg(*parts).first())).encode()


def assign_surrogates(
    entities: DataFrame, key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Assign each entity a `surrogate` that collides with no real value or other surrogate of its kind.

    `entities` must have one row per `kind` and `value`, with its `role`. When several entities generate the same
    candidate, the keyed seed breaks the tie. Each task emits only one row per candidate, so no task is overloaded
    even when millions of entities sample from a short list of names.
    """
    kind, value = map(F.col, _ENTITY_KEY)
    pending, assigned = entities, None
    reserved = entities.select("kind", value.alias("surrogate"))
    for attempt in itertools.count():
        seeded = evaluate_once(
            pending,
            "seed",
            hmac_sha256(key, F.concat_ws(":", F.lit(attempt), kind, value)),
        )
        seed = F.col("seed")
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        name = names.generate_name(
            value, F.coalesce("role", F.lit(names.FAMILY)), seed, attempt, scripts
        )
        surrogate = _dispatch_by_kind(
            kind, methodcaller("invent", value, seed, extra_length), name
        )
        candidates = latest(
            evaluate_once(seeded, "surrogate", surrogate),
            ["kind", "surrogate"],
            ["seed"],
        )
        accepted = materialise(
            candidates.join(reserved, ["kind", "surrogate"], "left_anti").select(
                *_ENTITY_KEY, "surrogate"
            )
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.drop("value"))
        pending = materialise(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return assigned


def replace_personal_data(
    documents: DataFrame,
    key: bytes | None = None,
    scripts: Sequence[Script] = SCRIPTS,
    text: str = "text",
    count_as: str | None = None,
) -> DataFrame:
    """Replace PII in the `text` column with surrogates, preserving all rows and columns.

    Detects names, email and IP addresses, bank account, phone, card and social security numbers, and credentials.
    `key` defaults to the session's `KEY_SETTING`. If neither is set, it is derived from the entities, so the result
    is deterministic but changes with the corpus. Pass a key to keep surrogates stable across runs, barring collisions.

    Texts are never truncated. Null texts, empty texts and texts without mentions are left unchanged. Duplicate rows
    and rows without an id get no special handling. If given, `count_as` names an output column for the replacement
    count and overwrites any existing column of that name; no other column is lost to a name collision.
    """
    # Alias the input columns so that they cannot collide with intermediate columns.
    aliases = {name: f"given_{index}" for index, name in enumerate(documents.columns)}
    scanned = materialise(
        _detect_mentions(documents.toDF(*aliases.values()), aliases[text], scripts)
    )
    mentions = materialise(_parse_mentions(scanned))
    valid_mentions = mentions.where("value IS NOT NULL")
    entities = materialise(
        valid_mentions.groupBy(*_ENTITY_KEY).agg(F.min("role").alias("role"))
    )
    key = (
        key
        or documents.sparkSession.conf.get(KEY_SETTING, "").encode()
        or _derive_key(entities)
    )
    # Both sides are materialised, so AQE can split the skewed partitions caused by very frequent entities.
    resolved = valid_mentions.join(
        materialise(assign_surrogates(entities, key, scripts)), _ENTITY_KEY
    )
    resolved = resolved.unionByName(
        mentions.where("value IS NULL"), allowMissingColumns=True
    )

    body = F.col("body")
    surrogate = F.col("surrogate")
    rendered = _dispatch_by_kind(
        F.col("kind"),
        methodcaller("render", body, surrogate),
        names.match_case(body, surrogate),
    )
    replacement = F.concat("lead", F.when(surrogate.isNull(), body).otherwise(rendered))
    ordered_replacements = F.sort_array(
        F.collect_list(F.struct("place", replacement.alias("text")))
    )["text"]
    changes = resolved.groupBy("key").agg(
        ordered_replacements.alias("written"), F.count(surrogate).alias("replaced")
    )
    rewritten = interleave_strings(
        F.split(aliases[text], _build_mention_pattern(F.col("people"))),
        F.col("written"),
    )
    changed = scanned.join(changes, "key").withColumn(aliases[text], rewritten)
    unchanged = scanned.where("key IS NULL").withColumn(
        "replaced", F.lit(0).cast("bigint")
    )

    output_cols = {
        name: column
        for name, column in aliases.items()
        if name.lower() != (count_as or "").lower()
    }
    output_cols |= {count_as: "replaced"} if count_as else {}
    return (
        unchanged.select(*output_cols.values())
        .union(changed.select(*output_cols.values()))
        .toDF(*output_cols)
    )
