"""PII pseudonymization: replace personal data with synthetic values of the same type and format.

Surrogates are derived from a secret key and the original value, so each person, number or address
maps to the same surrogate across the corpus. Candidates that collide with another entity's
surrogate or with a real value are rejected and regenerated. Uses only Spark built-in functions.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.files import Location
from tillflow.functions import to_columns
from tillflow.llm import pii_rules as rules
from tillflow.llm.runtime import checkpoint
from tillflow.operators.joins import lookup_join, semi_join
from tillflow.session import create_scratch_folder

_ENTITIES_TYPE = "array<struct<kind: string, surrogate: string>>"


def _infer_given_names(persons: DataFrame) -> DataFrame:
    """Return names that usually precede another name, with a title-based gender score (``titled``).

    Aggregating over the whole corpus gives each name a consistent kind and gender in all mentions.
    """
    return checkpoint(
        persons.selectExpr(f"inline({rules.NAME_OCCURRENCES})")
        .groupBy("value")
        .agg(
            *to_columns(
                "sum(if(leading, 1, -1)) AS margin",
                "sum(if(leading, titled, 0)) AS titled",
            )
        )
        .filter("margin > 0")
        .selectExpr("'family_name' AS kind", "value", "titled")
    )


def _with_names(
    candidate_docs: DataFrame, persons: DataFrame, given_names: DataFrame
) -> DataFrame:
    """Add ``names``: the name parts from each document's persons and qualifying word pairs.

    A pair qualifies if it matches a full name found elsewhere, or starts with one of
    ``given_names`` whose occurrences in known names, multiplied by the number of distinct such
    names, exceed its other occurrences.
    """
    full_names = persons.selectExpr(f"{rules.WITHOUT_TITLE} AS name").filter(
        "contains(name, ' ')"
    )
    known_pairs = full_names.selectExpr(
        "explode(array(substring_index(name, ' ', 2), substring_index(name, ' ', -2))) AS pair",
        "true AS known",
    )
    pairs = candidate_docs.selectExpr("id", "explode(pairs) AS pair")
    pairs = checkpoint(
        lookup_join(pairs, known_pairs.distinct(), "pair", how="left").selectExpr(
            "*", "substring_index(pair, ' ', 1) AS value"
        )
    )
    weight_expr = (
        "count(known) * count(DISTINCT if(known, pair, NULL)) - count_if(known IS NULL)"
    )
    pairs_by_given_name = semi_join(pairs, given_names, "value").groupBy("value")
    name_weights = pairs_by_given_name.agg(*to_columns(f"{weight_expr} AS weight"))
    untitled_names = (
        lookup_join(pairs, name_weights, "value", how="left")
        .filter("known OR weight > 0")
        .groupBy("id")
        .agg(*to_columns("collect_set(pair) AS untitled"))
    )
    person_names_expr = f"transform(persons, person -> {rules.WITHOUT_TITLE})"
    parts_expr = f"transform(concat({person_names_expr}, coalesce(untitled, array())), name -> split(name, ' '))"
    return candidate_docs.join(checkpoint(untitled_names), "id", "left").selectExpr(
        "id", "row", f"array_distinct(flatten({parts_expr})) AS names"
    )


def _extract_mentions(candidate_docs: DataFrame) -> DataFrame:
    """Return all regex matches with their ``kind`` and ``value``. A null kind means not PII."""
    matches_expr = rules.with_pattern(
        "zip_with(regexp_extract_all(row.text, {0}, 0), regexp_extract_all(row.text, {0}, 1),"
        " (mention, secret) -> struct(mention, secret <> '' AS is_secret))"
    )
    matches = candidate_docs.selectExpr(
        "id", f"posexplode({matches_expr}) AS (place, found)"
    ).selectExpr("id", "place", "found.*", "initcap(found.mention) AS word")
    names = candidate_docs.selectExpr("id", "explode(names) AS word", "true AS is_name")
    return checkpoint(
        matches.join(names, ["id", "word"], "left")
        .withColumn("kind", F.expr(rules.KIND))
        .selectExpr("id", "place", "mention", "kind", f"{rules.VALUE} AS value")
    )


def _with_keyed_hashes(entities: DataFrame, key: str) -> DataFrame:
    """Add ``keyed``, a keyed hash of each entity's kind and value.

    The key is read from a file because a literal would leak into query plans and event logs.
    """
    spark = entities.sparkSession
    folder = create_scratch_folder(spark, "key")
    try:
        Location(spark, f"{folder}/key").write_text(f"0{key.encode().hex()}")
        secret = spark.read.text(folder).toDF("key").scalar()
        message = F.concat_ws("\0", secret, "kind", "value")
        return checkpoint(entities.withColumn("keyed", F.sha2(message, 256)))
    finally:
        Location(spark, folder).remove_temporary_folder()


def _propose_surrogates(pending: DataFrame, attempt: int) -> DataFrame:
    seed_expr = f"sha2(keyed || {attempt}, 256) AS seed"
    seeded = pending.selectExpr("*", f"{attempt} AS attempt", seed_expr)
    return seeded.selectExpr("kind", "value", f"{rules.SURROGATE} AS surrogate")


def _with_inferred_names(mentions: DataFrame, given_names: DataFrame) -> DataFrame:
    """Reclassify mentions that match ``given_names`` as given names, and add ``titled``."""
    joined = lookup_join(mentions, given_names, "kind", "value", how="left")
    return joined.withColumn("kind", F.expr("if(titled IS NULL, kind, 'given_name')"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (kind, value, titled) a ``surrogate`` that is unique within its kind.

    A surrogate never equals the original value or another real value in the corpus, except that
    given names, which are not identifying, may be swapped for one another. Each iteration retries
    only the entities whose candidates were rejected.
    """
    pending = _with_keyed_hashes(
        entities.select("kind", "value", "titled").distinct(), key
    )
    real_values = pending.filter("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assigned = []
    for attempt in count():
        reserved = reduce(
            DataFrame.union, (df.drop("value") for df in assigned), real_values
        )
        accepted = checkpoint(
            _propose_surrogates(pending, attempt)
            .groupBy("kind", "surrogate")
            .agg(*to_columns("min(if(value = surrogate, NULL, value)) AS value"))
            .filter("value IS NOT NULL")
            .join(reserved, ["kind", "surrogate"], "left_anti")
        )
        assigned.append(accepted)
        pending = checkpoint(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, listed in order in ``entities`` (kind, surrogate).

    Detects email, IP and street addresses; phone, account and social security numbers; card numbers
    with a valid check digit; secrets; and names of up to three parts after a title or a common
    given name. A full name detected this way is matched in every document, including in uppercase,
    as is any name following a given name inferred from those matches. Chinese names are detected
    only before an honorific. Surrogates preserve the separators, case and script of the mention,
    and card and account numbers get valid check digits. Names preserve gender, determined by the
    common name lists, then the majority of titles, then the suffix. The supply of names is
    unbounded; when a numeric format is exhausted, surrogates get longer to avoid collisions.

    Null texts, empty texts and texts without PII are returned unchanged with no entities; rows
    excluded by the prefilter are never shuffled. Duplicate rows produce identical results. Other
    columns pass through unless they share an output column's name. Empty input gives empty output.
    """
    columns = [column for column in docs.columns if column.lower() != "entities"]
    candidate_docs = checkpoint(
        docs.filter(rules.MAY_CONTAIN_MENTIONS).select(
            F.monotonically_increasing_id().alias("id"),
            F.struct(*(docs[f"`{column}`"] for column in columns)).alias("row"),
            F.expr(rules.PERSONS).alias("persons"),
            F.expr(rules.WORD_PAIRS).alias("pairs"),
        )
    )
    persons = candidate_docs.selectExpr("explode(persons) AS person")
    given_names = _infer_given_names(persons)
    candidate_docs = _with_names(candidate_docs, persons, given_names)
    mentions = _with_inferred_names(_extract_mentions(candidate_docs), given_names)
    surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), key)
    replacements = (
        lookup_join(mentions, surrogates, "kind", "value", how="left")
        .selectExpr(
            "id", f"struct(place, kind, {rules.REPLACEMENT} AS surrogate) AS entity"
        )
        .groupBy("id")
        .agg(*to_columns("array_sort(collect_list(entity)) AS found"))
    )
    rewritten_docs = candidate_docs.join(replacements, "id", "left").selectExpr(
        "row",
        f"""if(found IS NULL, row.text, array_join(zip_with(
               {rules.with_pattern("split(row.text, {0}, -1)")}, found,
               (gap, entity) -> gap || coalesce(entity.surrogate, '')), '')) AS text""",
        f"""CAST(transform(filter(coalesce(found, array()), e -> e.kind IS NOT NULL),
                           e -> struct(e.kind, e.surrogate))
               AS {_ENTITIES_TYPE}) AS entities""",
    )
    unchanged_docs = docs.filter(f"NOT {rules.MAY_CONTAIN_MENTIONS}").select(
        *(docs[f"`{column}`"] for column in columns),
        F.array().cast(_ENTITIES_TYPE).alias("entities"),
    )
    return unchanged_docs.union(
        rewritten_docs.select(
            *(
                "text" if name.lower() == "text" else F.col("row")[name]
                for name in columns
            ),
            "entities",
        )
    )
