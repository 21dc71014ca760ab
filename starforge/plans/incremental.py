"""Later extracts: current versions, change history, and merges into the star.

A later extract re-sends known rows, corrections and new rows, each stamped with
``extracted_at``. Per source id the latest stamp wins; equal stamps are broken by the
other columns in order, NULLs last, so every merge is deterministic and applying the
same extract twice changes nothing. All per-id choices are grouped aggregates or
windows partitioned by source id; no step orders the whole table on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import date_is_valid, int_is_valid, parse_date, parse_price
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.materialize import materialize
from starforge.operators.relational import distinct_on, null_safe_equal_all
from starforge.plans import normalise as N
from starforge.spec import CUSTOMER_COLUMNS, DEFAULT_STUB_IDS, PERSON_KEY, PRODUCT_KEY, TRANSACTION_COLUMNS



def newest_first():
    """Ascending sort key that puts the latest ``extracted_at`` first and NULL stamps last."""
    return -F.unix_micros(F.col("extracted_at"))


def latest_per_id(rows: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Per non-NULL id the row with the latest ``extracted_at`` (NULL counts as oldest);
    ties go to the smallest by the other columns in order, NULLs last."""
    others = [c for c in columns if c != id_column]
    return distinct_on(rows.where(F.col(id_column).isNotNull()), [id_column], [newest_first(), *others])


def transaction_candidates(raw_transaction: DataFrame, raw_transaction_next: DataFrame) -> DataFrame:
    """First-sheet rows (extracted_at NULL) and extract rows, 12 text columns plus the stamp."""
    first = raw_transaction.select(*TRANSACTION_COLUMNS, F.lit(None).cast("timestamp").alias("extracted_at"))
    return first.unionByName(raw_transaction_next.select(*TRANSACTION_COLUMNS, "extracted_at"))


def latest_transaction_versions(raw_transaction: DataFrame, raw_transaction_next: DataFrame) -> DataFrame:
    """One current version of every source transaction across the sheet and the extract."""
    cands = transaction_candidates(raw_transaction, raw_transaction_next)
    return latest_per_id(cands, "transaction_id", TRANSACTION_COLUMNS)


def latest_customer_versions(raw_customer: DataFrame, raw_customer_next: DataFrame) -> DataFrame:
    """One row per non-NULL source customer id, the latest of the sheet and the extract, as text."""
    rows = raw_customer.select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp").alias("extracted_at")).unionByName(
        raw_customer_next.select(*CUSTOMER_COLUMNS, "extracted_at"))
    return latest_per_id(rows, "customer_id", CUSTOMER_COLUMNS)


def transaction_change_log(raw_transaction: DataFrame, raw_transaction_next: DataFrame) -> DataFrame:
    """Every column value a later version changes, with old and new text.

    The first sheet has one version of a sale, and so has every ``extracted_at``: of several
    rows the one that ``latest_transaction_versions`` would pick.
    """
    others = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    # Most sales have no later version, so nothing of them changes: they go no further than this join.
    resent = raw_transaction.join(raw_transaction_next.select("transaction_id"), "transaction_id", "left_semi")
    versions = distinct_on(transaction_candidates(resent, raw_transaction_next).where(
        F.col("transaction_id").isNotNull()), ["transaction_id", "extracted_at"], others)
    w = Window.partitionBy("transaction_id").orderBy(F.col("extracted_at").asc_nulls_first())
    with_prev = versions.select(
        "transaction_id", "extracted_at", *others,
        F.lag(F.struct(*others)).over(w).alias("__prev"),
    ).where(F.col("__prev").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__prev.{c}").alias("old_value"),
                 F.col(c).alias("new_value"), (~F.col(f"__prev.{c}").eqNullSafe(F.col(c))).alias("changed"))
        for c in others
    ])
    return (with_prev.select("transaction_id", "extracted_at", F.explode(changes).alias("ch"))
            .where("ch.changed")
            .select("transaction_id", "extracted_at", "ch.column_name", "ch.old_value", "ch.new_value"))


def customer_history(raw_customer: DataFrame, raw_customer_next: DataFrame) -> DataFrame:
    """Versions of each source customer's 14 attributes: the sheet row, then each change."""
    attrs = CUSTOMER_COLUMNS[1:]
    first = distinct_on(raw_customer.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS),
                        ["customer_id"], attrs)
    cands = first.select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from")).unionByName(
        raw_customer_next.where(F.col("customer_id").isNotNull())
        .select(*CUSTOMER_COLUMNS, F.col("extracted_at").alias("valid_from")))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("valid_from").asc_nulls_first(), *[F.col(c).asc_nulls_last() for c in attrs])
    prev = F.lag(F.struct(*attrs)).over(w)
    flagged = cands.select("*", prev.alias("__prev"))
    same = null_safe_equal_all([F.col(f"__prev.{c}") for c in attrs], [F.col(c) for c in attrs])
    starts = flagged.where(F.col("__prev").isNull() | ~same).drop("__prev")
    wv = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first(),
                                                   *[F.col(c).asc_nulls_last() for c in attrs])
    numbered = starts.select("*", F.row_number().over(wv).cast("int").alias("version"),
                             F.lead("valid_from").over(wv).alias("valid_to"),
                             F.lead(F.lit(1)).over(wv).isNull().alias("is_current"))
    return numbered.select("customer_id", "version", "valid_from", "valid_to", "is_current", *attrs)


def point_in_time_sales(raw_customer: DataFrame, raw_customer_next: DataFrame, raw_transaction: DataFrame,
                        raw_transaction_next: DataFrame, attributes: Sequence[str] = ("wealth_segment", "postcode", "state")) -> DataFrame:
    """Every current sale with its customer's attributes as they were at the end of the day of sale, in UTC.

    A sale from before the customer was known takes the first version, and ``assumed`` is
    true. A customer's versions come to the join as one row, so it multiplies no sale.
    """
    history = customer_history(raw_customer, raw_customer_next)
    versions = materialize(history.groupBy(F.col("customer_id").alias("known_id")).agg(F.sort_array(F.collect_list(
        F.struct("version", F.unix_micros("valid_from").alias("since"), *attributes))).alias("versions")), "customer-versions")
    sales = latest_transaction_versions(raw_transaction, raw_transaction_next).select(
        "transaction_id", "customer_id", parse_date("transaction_date").alias("transaction_date"),
        parse_price("list_price").alias("list_price")).where("transaction_date IS NOT NULL AND list_price IS NOT NULL")
    midnight = (F.unix_date("transaction_date").cast("long") + 1) * 86_400_000_000
    valid = F.filter("versions", lambda v: v["since"].isNull() | (v["since"] < midnight))
    joined = sales.join(versions, F.col("customer_id") == F.col("known_id")).withColumn("valid", F.try_element_at(valid, F.lit(-1)))
    chosen = F.coalesce("valid", F.element_at("versions", 1))
    return joined.select(*sales.columns, chosen["version"].alias("version"), *[chosen[c].alias(c) for c in attributes],
                         F.col("valid").isNull().alias("assumed"))


# ---------------------------------------------------------------------------- customers

def customer_dim_texts(raw_customer: DataFrame, stub_ids: Sequence[str]) -> DataFrame:
    """The customer dimension with its source texts (dob and valuation unparsed)."""
    numbered = assign_surrogate_keys(N.person_survivors(raw_customer), "customer_key", CUSTOMER_COLUMNS)
    base = numbered.select(F.col("customer_key"), F.col("customer_id").alias("customer_id_old"),
                           *CUSTOMER_COLUMNS[1:])
    if not stub_ids:
        return base
    top = base.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    stubs = N.stub_rows(raw_customer.sparkSession, stub_ids)
    return base.unionByName(stubs.select(
        (top + 1 + F.col("pos")).cast("long").alias("customer_key"), "customer_id_old",
        *[F.lit(None).cast("string").alias(c) for c in CUSTOMER_COLUMNS[1:]]))


def typed_customer_dim(text_dim: DataFrame) -> DataFrame:
    return N.typed_customer_rows(text_dim, "customer_key")


def merge_customer_texts(base: DataFrame, raw_customer_next: DataFrame) -> DataFrame:
    """Apply the extract to a text-form dimension: update known ids, add new persons."""
    attrs = CUSTOMER_COLUMNS[1:]
    changes = raw_customer_next.where(date_is_valid("dob") & int_is_valid("property_valuation"))
    latest = latest_per_id(changes.select(*CUSTOMER_COLUMNS, "extracted_at"), "customer_id", CUSTOMER_COLUMNS)
    upd = latest.select(F.col("customer_id").alias("__id"), *[F.col(c).alias(f"__n_{c}") for c in attrs])
    joined = base.join(upd, base["customer_id_old"] == upd["__id"], "left")
    updated = joined.select(
        "customer_key", "customer_id_old",
        *[F.when(F.col("__id").isNotNull(), F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) for c in attrs])
    known_ids = base.select(F.col("customer_id_old").alias("__known")).distinct()
    fresh = latest.join(known_ids, latest["customer_id"] == known_ids["__known"], "left_anti")
    persons = updated.select(*[F.col(c).alias(f"__p_{c}") for c in PERSON_KEY]).distinct()
    fresh = fresh.join(persons, null_safe_equal_all([fresh[c] for c in PERSON_KEY],
                                                    [persons[f"__p_{c}"] for c in PERSON_KEY]), "left_anti")
    fresh = distinct_on(fresh.select(*CUSTOMER_COLUMNS), PERSON_KEY, ["customer_id"])
    top = base.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    added = assign_surrogate_keys(fresh, "customer_key", ["customer_id"], start=top + 1)
    return updated.unionByName(added.select("customer_key", F.col("customer_id").alias("customer_id_old"), *attrs))


def upsert_customers(raw_customer: DataFrame, raw_customer_next: DataFrame,
                     stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """The customer dimension after merging the later extract."""
    return typed_customer_dim(merge_customer_texts(customer_dim_texts(raw_customer, stub_ids), raw_customer_next))


# ---------------------------------------------------------------------------- transactions

def extend_product_dim(product_dim: DataFrame, raw_transaction_next: DataFrame) -> DataFrame:
    """Add the extract's new product tuples, numbered after the largest key in product order."""
    tuples = raw_transaction_next.select(*PRODUCT_KEY).distinct()
    old = product_dim.select(F.col("product_id_old").alias("product_id"), *PRODUCT_KEY[1:])
    fresh = tuples.join(old, null_safe_equal_all([tuples[c] for c in PRODUCT_KEY], [old[c] for c in PRODUCT_KEY]),
                        "left_anti")
    top = product_dim.agg(F.coalesce(F.max("product_id"), F.lit(0))).scalar()
    numbered = assign_surrogate_keys(fresh, "product_key", PRODUCT_KEY, start=top + 1)
    return product_dim.unionByName(numbered.select(
        F.col("product_key").alias("product_id"), F.col("product_id").alias("product_id_old"), *PRODUCT_KEY[1:]))


def merge_fact(fact: DataFrame, latest: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Upsert the latest extract row per source id into the fact.

    A row that loads replaces every fact row of its id. Its rows, one per matching customer,
    take over their surrogates, smallest first; rows left without one take keys after the
    largest, in id text order. A row that does not load leaves the fact as it was. Merging
    the same rows again therefore changes nothing.
    """
    loaded = materialize(N.loaded_sales(latest.select(*TRANSACTION_COLUMNS), product_dim, customer_dim), "updates")
    touched = loaded.select(F.col("transaction_id_old").alias("__id")).distinct()
    of_touched = fact["transaction_id_old"] == touched["__id"]
    # An id has one row per customer that shares its source customer id, so each window is small.
    by_id = lambda *order: F.row_number().over(Window.partitionBy("__id").orderBy(*order))
    old = fact.join(touched, of_touched).select("__id", F.col("transaction_id").alias("__key"), by_id("transaction_id").alias("__rank"))
    new = loaded.withColumn("__id", F.col("transaction_id_old")).withColumn("__rank", by_id("customer_id", "product_id"))
    keyed = materialize(new.join(old, ["__id", "__rank"], "left"), "keyed-updates")
    replaced = keyed.where(F.col("__key").isNotNull()).select(F.col("__key").alias("transaction_id"), *loaded.columns)
    fresh = keyed.where(F.col("__key").isNull()).select(*loaded.columns)
    top = fact.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    order = ["transaction_id_old", "customer_id", *[c for c in N.FACT_COLUMNS[1:] if c not in ("transaction_id_old", "customer_id")]]
    added = assign_surrogate_keys(fresh, "transaction_id", order, start=top + 1)
    kept = fact.join(touched, of_touched, "left_anti")
    return kept.select(*N.FACT_COLUMNS).unionByName(replaced.select(*N.FACT_COLUMNS)).unionByName(
        added.select(*N.FACT_COLUMNS))


@dataclass
class Star:
    """The three tables with what later updates need: customers are kept by their source texts."""

    customer_texts: DataFrame
    product: DataFrame
    fact: DataFrame

    @property
    def customer(self) -> DataFrame:
        return typed_customer_dim(self.customer_texts)


def first_star(raw_customer: DataFrame, raw_transaction: DataFrame, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> Star:
    """The tables of the first sheets. Dimensions are written down, since every later step reads them."""
    texts = materialize(customer_dim_texts(raw_customer, stub_ids), "customers")
    product = materialize(N.build_product_dim(raw_transaction), "products")
    return Star(texts, product, N.build_transaction_fact(raw_transaction, product, typed_customer_dim(texts)))


def update_star(star: Star, raw_customer_next: DataFrame, raw_transaction_next: DataFrame) -> tuple[Star, DataFrame]:
    """The tables after both extracts, and the latest sales of the extract that don't load, with the reason.

    Surrogates stay; new rows get the ones after the largest. The same extracts again change nothing.
    """
    texts = materialize(merge_customer_texts(star.customer_texts, raw_customer_next), "customers")
    product = materialize(extend_product_dim(star.product, raw_transaction_next), "products")
    latest = materialize(latest_per_id(raw_transaction_next.select(*TRANSACTION_COLUMNS, "extracted_at"), "transaction_id",
                                       TRANSACTION_COLUMNS), "latest-sales")
    customer = typed_customer_dim(texts)
    rejected = N.quarantine_transactions(latest.select(*TRANSACTION_COLUMNS), customer)
    return Star(texts, product, merge_fact(star.fact, latest, product, customer)), rejected


def merge_transactions(raw_customer: DataFrame, raw_customer_next: DataFrame, raw_transaction: DataFrame,
                       raw_transaction_next: DataFrame, stub_ids: Sequence[str] = DEFAULT_STUB_IDS):
    """Returns (merged customers, merged products, merged fact, quarantined updates)."""
    star, rejected = update_star(first_star(raw_customer, raw_transaction, stub_ids), raw_customer_next, raw_transaction_next)
    return star.customer, star.product, star.fact, rejected


def with_source_id(raw_customer_next: DataFrame, raw_transaction_next: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both extracts without the rows that name no customer or sale to bring up to date."""
    return (raw_customer_next.where(F.col("customer_id").isNotNull()),
            raw_transaction_next.where(F.col("transaction_id").isNotNull()))


def sales_as_of(raw_customer: DataFrame, raw_customer_next: DataFrame, raw_transaction: DataFrame,
                raw_transaction_next: DataFrame, as_of: dt.datetime, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Every sale with its product and customer as they were known at ``as_of``.

    Only extract rows stamped up to then take part, so later ones never change the result.
    """
    known = F.col("extracted_at") <= F.lit(as_of)
    extracts = with_source_id(raw_customer_next.where(known), raw_transaction_next.where(known))
    star, _ = update_star(first_star(raw_customer, raw_transaction, stub_ids), *extracts)
    return N.denormalize(star.fact, star.product, star.customer)


def row_changes(table: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that counts what changed between two versions of a table, by its surrogate key."""
    others = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*others).alias("old"))
    new = after.select(key, F.struct(*others).alias("new"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return old.join(new, key, "full_outer").agg(
        F.count_if(had).alias("rows_before"), F.count_if(~had).alias("rows_added"), F.count_if(~has).alias("rows_removed"),
        F.count_if(had & has & (F.col("old") != F.col("new"))).alias("rows_changed"), F.count_if(has).alias("rows_after"),
    ).select(F.lit(table).alias("table_name"), "*")


def resolve_late_customers(raw_customer: DataFrame, raw_customer_next: DataFrame, raw_transaction: DataFrame,
                           stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Sales dropped for an unknown customer that a customer added by the extract now resolves."""
    base_text = customer_dim_texts(raw_customer, stub_ids)
    before = typed_customer_dim(base_text)
    after = typed_customer_dim(merge_customer_texts(base_text, raw_customer_next))
    dropped = N.quarantine_transactions(raw_transaction, before).where(F.col("reason") == "unknown_customer")
    top = before.agg(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    fresh = after.where(F.col("customer_id") > top).select("customer_id", "customer_id_old")
    return dropped.join(fresh, dropped["customer_id"] == fresh["customer_id_old"]).select(
        "transaction_id", "customer_id_old", fresh["customer_id"])


def product_key_drift(raw_transaction: DataFrame, raw_transaction_next: DataFrame) -> DataFrame:
    """Source product ids of the first sheet that the later extract sends with new
    attribute tuples: (product_id, tuples_before, new_tuples).

    Each new tuple becomes a new product on merge, so drift shows where the source id
    alone would have silently changed a product's attributes.
    """
    before = raw_transaction.select(*PRODUCT_KEY).distinct()
    after = raw_transaction_next.select(*PRODUCT_KEY).distinct()
    fresh = after.join(before, null_safe_equal_all([after[c] for c in PRODUCT_KEY], [before[c] for c in PRODUCT_KEY]),
                       "left_anti")
    known = before.groupBy("product_id").agg(F.count(F.lit(1)).alias("tuples_before"))
    drift = fresh.groupBy("product_id").agg(F.count(F.lit(1)).alias("new_tuples"))
    return drift.join(known, drift["product_id"].eqNullSafe(known["product_id"])).select(
        drift["product_id"], "tuples_before", "new_tuples")


def customer_versions_dimension(raw_customer: DataFrame, raw_customer_next: DataFrame) -> DataFrame:
    """A type-2 customer dimension: one surrogate per version of a source customer.

    Versions come from ``customer_history``; surrogates are dense, in (source id text,
    version) order, so a rerun gives the same keys. Sales join it on the source id and
    ``valid_from <= extraction time < valid_to`` to get the attributes valid then.
    """
    history = customer_history(raw_customer, raw_customer_next)
    keyed = assign_surrogate_keys(history, "customer_version_key", ["customer_id", "version"])
    return keyed.select("customer_version_key", *history.columns)
