"""Pseudonymise PII with realistic surrogates that keep the text readable, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.columns import pack_rows, row_key, salt_columns, unpack_rows
from rentlake.llm.pii_patterns import (
    PRESERVED_WORD,
    MENTION_SUFFIX,
    MENTION_PREFIX,
    PERSON,
    PII_PATTERNS,
    SURNAME_ENDINGS,
)
from rentlake.llm.staging import StagedTable
from rentlake.llm.surrogates import assign_surrogates, characters, given_name_surrogates
from rentlake.operators.lineage import materialize

# PII kinds whose values are compared without punctuation.
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_PUNCTUATION = "[^A-Za-z0-9]"


def pseudonymize_pii(documents: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add the mention count ``n_replaced`` and the detected ``kinds``.

    Detects email, IP, MAC and street addresses; phone, card, account and social security numbers; passwords, access
    keys and tokens; and person names with a title or a common given name. Each word of a name is replaced, except for
    initials and particles, including where it appears on its own in the same document.

    Surrogates preserve format, script, case and, for names, gender, and have valid check digits. The mapping from
    values to surrogates is one-to-one across the corpus, ignoring punctuation and capitalisation. Only given-name
    surrogates can coincide with a value that occurs in the corpus.

    Surrogates are keyed by ``secret``, and anyone who has it can test guesses of the original values. Pass one to get
    the same surrogates across corpora, barring collisions. It defaults to a digest of all texts that contain a mention.

    Null texts and texts without mentions are returned unchanged. The result depends only on the text, so ids may be
    null or duplicated. Empty input gives empty output.
    """
    key = row_key(documents, "text")
    detections = materialize(
        _detect_mentions(documents.select(key.alias("key"), "text")).dropDuplicates(
            ["key"]
        )
    )
    if secret is None:
        (secret,) = detections.agg(
            F.concat_ws(" ", F.bit_xor("key.high"), F.bit_xor("key.low"))
        ).first()
    given_names = given_name_surrogates(secret)
    parts = materialize(_explode_mentions(detections, list(given_names)))

    surrogates = assign_surrogates(
        parts.filter(~F.col("kind").isin("kept word", "given name")), secret
    )
    matched = surrogates.join_to(
        parts, ["kind", "value"], "left", ["key", "mention_no"]
    )
    given_name_map = F.str_to_map(
        F.lit(
            ",".join(f"{name}:{surrogate}" for name, surrogate in given_names.items())
        )
    )
    matched = matched.withColumn(
        "surrogate", F.coalesce("surrogate", given_name_map[F.col("value")], "value")
    )
    edits = StagedTable(_collect_replacements(matched))

    rows = edits.join_to(
        pack_rows(documents, key), ["key"], "left", salt_columns("doc_id")
    )
    segments = F.split("row.text", _mention_pattern(F.col("names")))
    replaced_text = F.array_join(
        F.zip_with(
            segments,
            "replacements",
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
    result_columns = {
        "text": F.when(F.isnull("names"), F.col("row.text")).otherwise(replaced_text),
        "n_replaced": F.zeroifnull(F.array_size("replacements")).cast("long"),
        "kinds": F.coalesce("kinds", F.array().cast("array<string>")),
    }
    return unpack_rows(rows, result_columns)


def _mention_pattern(names: Column) -> Column:
    return F.concat(F.lit(MENTION_PREFIX), names, F.lit(MENTION_SUFFIX))


def _detect_mentions(texts: DataFrame) -> DataFrame:
    """Return the ordered ``mentions`` of each text containing PII, and its person ``names`` as a regex alternation."""
    first_pass = F.regexp_extract_all("text", _mention_pattern(F.lit("")), 0)
    # Wrapping the search in a generator stops Spark from re-evaluating it for every expression that uses the result.
    with_mentions = texts.withColumn("mentions", F.explode(F.array(first_pass))).filter(
        "size(mentions) > 0"
    )
    person_mentions = F.filter("mentions", lambda mention: mention.rlike(f"^{PERSON}$"))
    words = F.array_distinct(
        F.flatten(F.transform(person_mentions, lambda person: F.split(person, " ")))
    )
    longest_first = F.sort_array(
        F.filter(words, lambda word: ~word.rlike(PRESERVED_WORD)), asc=False
    )
    with_names = with_mentions.withColumn(
        "names", F.array_join(F.array_prepend(longest_first, ""), "|")
    )
    second_pass = F.regexp_extract_all("text", _mention_pattern(F.col("names")), 0)
    mentions = F.when(F.col("names") == "", F.col("mentions")).otherwise(second_pass)
    return with_names.select("key", "names", mentions.alias("mentions"))


def _explode_mentions(detections: DataFrame, given_names: list[str]) -> DataFrame:
    """Return one row per mention, or per word for person names, with the ``written`` text and its prefix and suffix.

    ``value`` is the normalised form of ``written``, shared by all its formatting variants.
    """
    mention = F.col("mention")

    def build_part(
        kind: Column, before: Column, written: Column, after: Column
    ) -> Column:
        return F.struct(
            kind.alias("kind"),
            before.alias("before"),
            written.alias("written"),
            after.alias("after"),
        )

    def parse_name_part(word: Column, position: Column) -> Column:
        kind = F.when(word.rlike(PRESERVED_WORD), "kept word").when(
            F.lower(word).isin(given_names), "given name"
        )
        stem = F.regexp_replace(word, f"(?<=..)(?:{'|'.join(SURNAME_ENDINGS)})$", "")
        written = F.when(kind.isNull(), stem).otherwise(word)
        space = F.when(position > 0, " ").otherwise("")
        return build_part(
            kind.otherwise("surname"),
            space,
            written,
            F.substr(word, F.length(written) + 1),
        )

    pattern_matches = []
    for pattern in PII_PATTERNS:
        anchored_regex = f"^({pattern.before})({pattern.value})({pattern.after})$"
        groups = (
            F.regexp_extract(mention, anchored_regex, group) for group in (1, 2, 3)
        )
        pattern_matches.append(
            F.when(
                mention.rlike(anchored_regex),
                F.array(build_part(F.lit(pattern.kind), *groups)),
            )
        )
    parsed = F.coalesce(
        *pattern_matches, F.transform(F.split(mention, " "), parse_name_part)
    )

    mentions = detections.select(
        "key", "names", F.posexplode("mentions").alias("mention_no", "mention")
    )
    parts = mentions.select("*", F.posexplode(parsed).alias("part_no", "part")).select(
        "*", "part.*"
    )
    kind, written = F.col("kind"), F.col("written")
    value = F.when(
        kind.isin(*_NUMERIC_KINDS), F.regexp_replace(written, _PUNCTUATION, "")
    ).when(kind == "secret", written)
    return parts.withColumn("value", value.otherwise(F.lower(written))).drop(
        "mention", "part"
    )


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match ``written``: its punctuation for numbers, or its capitalisation for words."""
    kind = F.col("kind")
    written = F.col("written")
    surrogate = F.col("surrogate")

    def restore_punctuation(character: Column, position: Column) -> Column:
        offset = F.length(F.regexp_replace(F.left(written, position), _PUNCTUATION, ""))
        return F.when(character.rlike(_PUNCTUATION), character).otherwise(
            F.substring(surrogate, offset + 1, 1)
        )

    def restore_case(character: Column, position: Column) -> Column:
        original = F.substring(written, position + 1, 1)
        return F.when(original == F.lower(original), character).otherwise(
            F.upper(character)
        )

    extra_chars = F.substr(surrogate, F.length("value") + 1)
    number = F.concat(
        F.array_join(F.transform(characters(written), restore_punctuation), ""),
        extra_chars,
    )
    word = F.array_join(F.transform(characters(surrogate), restore_case), "")
    # Surrogates for secrets already have the right case, and restoring it per character would take quadratic time.
    return (
        F.when(kind.isin(*_NUMERIC_KINDS), number)
        .when(kind == "secret", surrogate)
        .otherwise(word)
    )


def _collect_replacements(parts: DataFrame) -> DataFrame:
    """Collect each text's ``replacements`` in order. Line feeds are a safe delimiter, as no mention contains one."""
    delimiter = F.when(F.col("part_no") == 0, "\n").otherwise("")
    fragment = F.struct(
        "mention_no",
        "part_no",
        F.concat(delimiter, "before", _format_surrogate(), "after").alias("text"),
    )
    kind = F.when(
        F.col("kind").isin("kept word", "given name", "surname"), "person"
    ).otherwise(F.col("kind"))
    joined = F.array_join(F.sort_array(F.collect_list(fragment)).text, "")
    replacements = F.split(F.substr(joined, F.lit(2)), "\n").alias("replacements")
    return parts.groupBy("key", "names").agg(
        replacements, F.sort_array(F.collect_set(kind)).alias("kinds")
    )
