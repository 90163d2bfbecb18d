"""Entity resolution: match customer keys that belong to the same person and merge them into a golden record.

A shared contact alone isn't enough, because households and offices share phones and emails. After normalizing case,
accents, punctuation and placeholders, two keys are linked if they have

* the same full name, and the same email or phone (the other has changed);
* the same first name, and the same email and phone or the same customer number (the surname has changed);
* the same email, or the same phone and no email, and full names one typo apart, unless their phones or customer
  numbers conflict or both spellings are well established; or
* the same full name and emails one mistyped letter apart, provided some key with that name has no phone, unless
  their customer numbers conflict.

A second pass detects surname changes, using the number of people per contact after spelling variants are merged.
Two people with the same first name and contact are linked unless their customer numbers conflict or the contact is
shared so widely that a first name collision is likely.

Every rule is an equality on derived match keys, so there are no pairwise comparisons and a block of any size
produces one edge per record. Each connected component is one person.
"""

import unicodedata
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.analytics.customer_keys import customer_number
from tallyhouse.analytics.identity import normalize_email, normalize_phone
from tallyhouse.models.gold import CUSTOMERS
from tallyhouse.models.silver import CUSTOMER_DETAILS, key_of, transaction
from tallyhouse.operators.components import connected_components, relabel
from tallyhouse.operators.skew import look_up
from tallyhouse.operators.slices import with_group_totals
from tallyhouse.sources.rows import MISSING_TOKENS
from tallyhouse.storage.scratch import stage

# A spelling is established (not a typo) if its sale count exceeds both 1 and this fraction of the sale count of
# its contact's most frequent key.
ESTABLISHED_MIN_RATIO = 0.1

# Match on first name and one contact only if the expected number of name collisions on that contact is below this.
NAME_COLLISION_THRESHOLD = 0.2

# Smoothing prior for first name frequencies: assume this many equally common names.
_PRIOR_FIRST_NAMES = 200

_CONTACT_COLUMNS = ("email", "phone")

# A block is rejected if it has conflicting values in any of these columns that its match rule checks.
_CONFLICT_CHECK_COLUMNS = ("phone", "number", "established_name")


def match_customers(bronze_df: DataFrame) -> DataFrame:
    """Return each `customer_id` with its `person_id` and that person's `member_count` and merged attributes.

    Each attribute comes from the most recently landed key with a valid value. Keys seen more than once take
    priority, since typos are rarely repeated.
    """
    # Materialize to keep the generated serials stable. They are cheaper to shuffle and aggregate than customer ids.
    records_df = stage(
        _build_customer_records(bronze_df).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    enriched_df = _with_match_context(records_df)
    fuzzy_components_df = connected_components(
        _build_match_edges(_build_fuzzy_match_keys(enriched_df))
    )
    name_change_components_df = connected_components(
        _build_match_edges(
            _build_name_change_keys(
                stage(relabel(enriched_df, fuzzy_components_df, "serial"))
            )
        )
    )
    clustered_df = relabel(
        stage(relabel(records_df, fuzzy_components_df, "serial")),
        name_change_components_df,
        "serial",
    )

    def build_candidate(attribute: str) -> Column:
        sort_keys = ((col("rows") > 1).alias("confirmed"), "last_landed", "customer_id")
        return when(
            col(attribute).isNotNull(),
            struct(*sort_keys, col(f"shown.{attribute}").alias("value")),
        )

    survivorship_aggs = {
        f"best_{name}": (F.max, build_candidate(name)) for name in CUSTOMERS.attributes
    }
    cluster_aggs = {
        "person_id": (F.min, "customer_id"),
        "member_count": (F.sum, lit(1)),
        **survivorship_aggs,
    }
    people_df = with_group_totals(
        clustered_df, ["serial"], salt_by="customer_id", **cluster_aggs
    )
    merged_cols = (
        col(f"best_{name}.value").alias(name) for name in CUSTOMERS.attributes
    )
    return people_df.select("customer_id", "person_id", "member_count", *merged_cols)


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and keep only letters and digits. Return null if the result is empty."""
    accented = [
        letter
        for letter in map(chr, range(0xC0, 0x2000))
        if letter.islower() and _strip_accent(letter) != letter
    ]
    unaccented_name = translate(
        lower(name), "".join(accented), "".join(map(_strip_accent, accented))
    )
    return nullif(
        regexp_replace(
            unaccented_name, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
        ),
        lit(""),
    )


def _strip_accent(letter: str) -> str:
    return unicodedata.normalize("NFD", letter)[0]


def _build_customer_records(bronze_df: DataFrame) -> DataFrame:
    """Build one row per customer key with normalized attributes, display values (`shown`), row count and recency.

    Sales occasionally carry another customer's number, so `number` is the most frequent value for the key.
    """

    def trim_and_nullify(column: str, alias: str) -> Column:
        text = regexp_replace(column, r"\A[\s\h]++|(?<![\s\h])[\s\h]++\z", "")
        return when(~text.isin("", *MISSING_TOKENS), text).alias(alias)

    display_values = struct(
        *map(trim_and_nullify, CUSTOMER_DETAILS, CUSTOMERS.attributes)
    )
    number_frequency = when(col("number").isNotNull(), struct("rows", "number"))
    return (
        transaction(bronze_df, number=customer_number())
        .groupBy(*CUSTOMER_DETAILS, "number")
        .agg(count("*").alias("rows"), F.max("landed_at").alias("last_landed"))
        .withColumns({"customer_id": key_of("customer_id"), "shown": display_values})
        .groupBy("customer_id")
        .agg(
            F.max(number_frequency)["number"].alias("number"),
            F.sum("rows").alias("rows"),
            F.max("last_landed").alias("last_landed"),
            F.min("shown").alias("shown"),
        )
        .withColumns(
            {
                "first_name": normalize_name(col("shown.first_name")),
                "last_name": normalize_name(col("shown.last_name")),
                "email": normalize_email(col("shown.email")),
                "phone": normalize_phone(col("shown.phone")),
            }
        )
    )


def _with_match_context(records_df: DataFrame) -> DataFrame:
    """Add the contact-level columns used by the match rules and fill missing names from records with the same contact.

    A missing name part is filled only if all records with the same contact agree on it. Otherwise a record without
    a name could link two different people in the same household.
    """
    name_parts = ("first_name", "last_name")
    primary_contact = coalesce(
        *_CONTACT_COLUMNS, format_string("nobody else's %d", "serial")
    )
    number = col("number").cast("string")
    contacts_df = records_df.select(
        "serial",
        "rows",
        number,
        *CUSTOMERS.attributes,
        primary_contact.alias("contact"),
    )
    min_max_aggs = {f"min_{part}": (F.min, part) for part in name_parts} | {
        f"max_{part}": (F.max, part) for part in name_parts
    }
    is_consistent = {
        part: col(f"min_{part}").eqNullSafe(col(f"max_{part}")) for part in name_parts
    }
    is_established = col("rows") > greatest(
        lit(1), ESTABLISHED_MIN_RATIO * col("most_rows")
    )
    return stage(
        with_group_totals(
            contacts_df,
            ["contact"],
            salt_by="serial",
            most_rows=(F.max, "rows"),
            **min_max_aggs,
        )
        .withColumns(
            {
                part: coalesce(part, when(is_consistent[part], col(f"min_{part}")))
                for part in name_parts
            }
        )
        .withColumns(
            {
                "full_name": concat(*name_parts),
                "names_vary": ~(
                    is_consistent["first_name"] & is_consistent["last_name"]
                ),
            }
        )
        .withColumn("established_name", when(is_established, col("full_name")))
        .drop("most_rows", *min_max_aggs)
    )


def _key(
    rule: str, *parts: Column | str, unless_differing: Sequence[str] = ()
) -> Column:
    """Build a struct of the match key `text` (null if any part is null) and the rule's conflict check values."""
    text = concat(lit(rule), *(token for part in parts for token in (lit("\n"), part)))
    conflict_cols = (
        name if name in unless_differing else lit(None).cast("string").alias(name)
        for name in _CONFLICT_CHECK_COLUMNS
    )
    return struct(text.alias("text"), *conflict_cols)


def _build_fuzzy_match_keys(records_df: DataFrame) -> DataFrame:
    """Return one row per record `serial` and match key. Typo variants are generated only where a match is possible."""
    missing_phone_df = stage(
        records_df.filter("phone IS NULL")
        .groupBy("full_name")
        .agg(count("*").alias("phoneless_keys"))
    )
    name_variants = _typo_variants(when(col("names_vary"), col("full_name")))
    email_variants = _typo_variants(when(col("phoneless_keys") > 0, col("email")))

    def build_name_typo_keys(name: Column) -> Column:
        # Also block by phone and customer number, so a typo still matches when other household members conflict.
        scopes = {
            "name typo": (),
            "name typo by phone": ("phone",),
            "name typo by number": ("number",),
        }
        keys = (
            _key(
                rule, name, "contact", *scope, unless_differing=_CONFLICT_CHECK_COLUMNS
            )
            for rule, scope in scopes.items()
        )
        return array(*keys)

    keys = concat(
        array(
            *(
                _key("full name", "full_name", contact_col)
                for contact_col in _CONTACT_COLUMNS
            )
        ),
        array(
            _key("contacts", "first_name", *_CONTACT_COLUMNS),
            _key("number", "first_name", "number"),
        ),
        flatten(transform(name_variants, build_name_typo_keys)),
        transform(
            email_variants,
            lambda email: _key(
                "email typo", "full_name", email, unless_differing=["number"]
            ),
        ),
    )
    return look_up(records_df, missing_phone_df, "full_name", "left").select(
        "serial", inline(keys)
    )


def _build_name_change_keys(records_df: DataFrame) -> DataFrame:
    """Build (first name, contact) match keys where name collisions are unlikely. Here `serial` identifies a person."""
    named_df = records_df.filter("first_name IS NOT NULL")
    contacts_df = named_df.select(
        "serial",
        "first_name",
        "number",
        explode(array(*_CONTACT_COLUMNS)).alias("contact"),
    )
    contacts_df = stage(contacts_df.filter("contact IS NOT NULL").distinct())
    shared_contacts_df = stage(
        contacts_df.groupBy("contact")
        .agg(count_distinct("serial").alias("users"))
        .filter("users > 1")
    )
    name_counts_df = stage(
        named_df.groupBy("first_name").agg(count_distinct("serial").alias("bearers"))
    )
    # Discount the candidate match so that it doesn't inflate the frequency of its own name.
    name_frequency = (col("bearers") - 1) / (
        name_counts_df.agg(F.sum("bearers")).scalar() + _PRIOR_FIRST_NAMES
    )
    return (
        look_up(
            look_up(contacts_df, shared_contacts_df, "contact"),
            name_counts_df,
            "first_name",
            keys_from=contacts_df,
        )
        .filter((col("users") - 1) * name_frequency < NAME_COLLISION_THRESHOLD)
        .select(
            "serial",
            inline(
                array(
                    _key(
                        "first name",
                        "first_name",
                        "contact",
                        unless_differing=["number"],
                    )
                )
            ),
        )
    )


def _typo_variants(text: Column) -> Column:
    """Return the text and its single-character deletions. Strings one typo apart share a variant.

    Digits are never deleted, because they distinguish the email addresses of people with the same name.
    """

    def delete_char(position: Column) -> Column:
        return when(
            ~text.substr(position, lit(1)).between("0", "9"),
            overlay(text, lit(""), position, 1),
        )

    return coalesce(transform(sequence(lit(1), length(text) + 1), delete_char), array())


def _build_match_edges(keys_df: DataFrame) -> DataFrame:
    """Build an edge from each record to the lowest `serial` with the same match key, skipping blocks with conflicts.

    Most match keys belong to a single record and are filtered out.
    """
    conflict_hashes = (
        when(isnotnull(name), xxhash64(name)).alias(name)
        for name in _CONFLICT_CHECK_COLUMNS
    )
    hashed_df = stage(
        keys_df.filter("text IS NOT NULL").select(
            "serial", unhex(md5("text")).alias("match_key"), *conflict_hashes
        )
    )
    is_consistent = reduce(
        and_, (F.min(name).eqNullSafe(F.max(name)) for name in _CONFLICT_CHECK_COLUMNS)
    )
    is_match = (is_consistent & (F.min("serial") < F.max("serial"))).alias("links")
    blocks_df = stage(
        hashed_df.groupBy("match_key")
        .agg(F.min("serial").alias("a"), is_match)
        .filter("links")
    )
    return look_up(hashed_df, blocks_df, "match_key").selectExpr("a", "serial AS b")
