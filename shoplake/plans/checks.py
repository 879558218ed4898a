"""The warehouse's declared data checks and the reports built from them.

``DECLARED_CHECKS`` lists every column check by table: 249 of them, plus the
two free-form checks (line amounts on the allocated lines, temporal coherence
on the staged orders) for 251 in all. The suite runs them as one Spark job:
one fused scan per table for the row-level and accepted-values checks, one
aggregation per unique check and one anti-join per relationship.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import surrogate_key
from shoplake.plans.staging import instant
from shoplake.schemas import RAW_KEYS, RAW_TABLES, SYNCED

# Declared column checks per table: not_null, unique, no_empty_strings,
# positive_values (fails below zero only), accepted_values (column, values)
# and relationships (column, parent table, parent column).
DECLARED_CHECKS: dict[str, dict[str, list]] = {
    "raw_addresses": {
        "not_null": ["address_id", "zipcode", "address", "state", "_fivetran_synced"],
        "unique": ["address_id"],
        "no_empty_strings": ["address_id", "zipcode", "address", "state"],
    },
    "raw_events": {
        "not_null": ["event_id", "page_url", "event_type", "user_id", "created_at", "_fivetran_synced"],
        "unique": ["event_id"],
        "no_empty_strings": ["event_id", "page_url", "event_type", "user_id"],
    },
    "raw_orders": {
        "not_null": ["order_id", "shipping_cost", "address_id", "created_at", "order_cost", "user_id", "order_total",
                     "status", "_fivetran_synced"],
        "unique": ["order_id"],
        "no_empty_strings": ["order_id", "address_id", "user_id", "status"],
        "positive_values": ["shipping_cost", "order_cost", "order_total"],
        "accepted_values": [("status", ["preparing", "shipped", "delivered"])],
    },
    "raw_users": {
        "not_null": ["user_id", "created_at", "email", "_fivetran_synced"],
        "unique": ["user_id"],
        "no_empty_strings": ["user_id", "email"],
        "positive_values": ["total_orders"],
    },
    "raw_promos": {
        "not_null": ["promo_id", "discount", "_fivetran_synced"],
        "unique": ["promo_id"],
        "no_empty_strings": ["promo_id"],
        "positive_values": ["discount"],
    },
    "raw_order_items": {
        "not_null": ["order_id", "product_id", "quantity", "_fivetran_synced"],
        "no_empty_strings": ["order_id", "product_id"],
        "positive_values": ["quantity"],
    },
    "raw_products": {
        "not_null": ["product_id", "price", "name", "inventory", "_fivetran_synced"],
        "unique": ["product_id"],
        "no_empty_strings": ["product_id", "name"],
        "positive_values": ["price", "inventory"],
    },
    "stg_addresses": {
        "not_null": ["address_id", "zipcode", "address_line", "country", "country_sk", "date_load"],
        "unique": ["address_id"],
        "no_empty_strings": ["address_id", "zipcode", "address_line", "country", "state"],
        "relationships": [("country_sk", "stg_country", "country_sk"), ("state_sk", "stg_state", "state_sk"),
                          ("zipcode_sk", "stg_zipcode", "zipcode_sk")],
    },
    "stg_country": {
        "not_null": ["country_sk", "desc_country"],
        "unique": ["country_sk"],
        "no_empty_strings": ["desc_country"],
    },
    "stg_event_type": {
        "not_null": ["event_type_sk", "event_type_code"],
        "unique": ["event_type_sk"],
        "no_empty_strings": ["event_type_code"],
    },
    "stg_events": {
        "not_null": ["event_id", "event_created_at", "event_date", "event_type", "date_load"],
        "unique": ["event_id"],
        "no_empty_strings": ["event_id", "page_url", "event_type"],
        "accepted_values": [("date_deleted", [True, False])],
        "relationships": [("user_id", "stg_users", "user_id"), ("product_id", "stg_products", "product_id"),
                          ("order_id", "stg_orders", "order_id"), ("event_type_sk", "stg_event_type", "event_type_sk")],
    },
    "stg_order_items": {
        "not_null": ["order_items_id", "order_id", "product_id", "quantity", "date_load"],
        "unique": ["order_items_id"],
        "no_empty_strings": ["order_items_id", "order_id", "product_id"],
        "relationships": [("order_id", "stg_orders", "order_id"), ("product_id", "stg_products", "product_id")],
    },
    "stg_order_status": {
        "not_null": ["order_status_sk", "order_status_code"],
        "unique": ["order_status_sk"],
        "no_empty_strings": ["order_status_code"],
    },
    "stg_orders": {
        "not_null": ["order_id", "shipping_cost", "address_id", "order_created_at", "order_cost", "user_id",
                     "order_total", "status", "date_load"],
        "unique": ["order_id"],
        "no_empty_strings": ["order_id", "shipping_service_code", "address_id", "user_id", "status"],
        "relationships": [("shipping_service_id", "stg_shipping_service", "shipping_service_sk"),
                          ("address_id", "stg_addresses", "address_id"), ("promo_id", "stg_promos", "promo_id"),
                          ("user_id", "stg_users", "user_id"), ("order_status_id", "stg_order_status", "order_status_sk")],
    },
    "stg_products": {
        "not_null": ["product_id", "product_price", "product_name", "is_in_stock", "date_load"],
        "unique": ["product_id"],
        "no_empty_strings": ["product_id", "product_name"],
        "accepted_values": [("is_in_stock", ["No", "Yes"])],
    },
    "stg_promo_status": {
        "not_null": ["promo_status_sk", "promo_status_code"],
        "unique": ["promo_status_sk"],
        "no_empty_strings": ["promo_status_code"],
    },
    "stg_promos": {
        "not_null": ["promo_id", "promo_desc", "promo_value", "promo_status", "promo_status_sk", "date_load"],
        "unique": ["promo_id"],
        "no_empty_strings": ["promo_id", "promo_desc", "promo_status"],
        "relationships": [("promo_status_sk", "stg_promo_status", "promo_status_sk")],
    },
    "stg_shipping_service": {
        "not_null": ["shipping_service_sk", "shipping_service_name"],
        "unique": ["shipping_service_sk"],
        "no_empty_strings": ["shipping_service_name"],
    },
    "stg_state": {
        "not_null": ["state_sk", "desc_state", "country_sk"],
        "unique": ["state_sk"],
        "no_empty_strings": ["desc_state"],
        "relationships": [("country_sk", "stg_country", "country_sk")],
    },
    "stg_users": {
        "not_null": ["user_id", "first_name", "last_name", "email", "user_created_at", "user_updated_at", "date_load"],
        "unique": ["user_id", "email"],
        "no_empty_strings": ["user_id", "first_name", "last_name", "email"],
        "relationships": [("address_id", "stg_addresses", "address_id")],
    },
    "stg_zipcode": {
        "not_null": ["zipcode_sk", "desc_zipcode", "state_sk", "country_sk"],
        "unique": ["zipcode_sk"],
        "no_empty_strings": ["desc_zipcode"],
        "relationships": [("state_sk", "stg_state", "state_sk"), ("country_sk", "stg_country", "country_sk")],
    },
    "int_order_items_promos": {
        "not_null": ["order_items_id", "order_id", "product_id", "quantity", "date_load"],
        "unique": ["order_items_id"],
        "no_empty_strings": ["order_items_id", "order_id", "product_id"],
    },
    "dim_addresses": {"not_null": ["address_sk", "address_id"], "unique": ["address_sk"]},
    "dim_event_type": {"not_null": ["event_type_sk", "event_type_code"], "unique": ["event_type_sk", "event_type_code"]},
    "dim_date": {"not_null": ["date_day"], "unique": ["date_day"]},
    "dim_order_status": {"not_null": ["order_status_sk", "order_status_code"],
                         "unique": ["order_status_sk", "order_status_code"]},
    "dim_products": {"not_null": ["product_sk", "product_id"], "unique": ["product_sk", "product_id"]},
    "dim_promos": {"not_null": ["promo_sk", "promo_id"], "unique": ["promo_sk", "promo_id"]},
    "dim_shipping_service": {"not_null": ["shipping_service_sk"], "unique": ["shipping_service_sk"]},
    "dim_users": {"not_null": ["user_sk", "user_id"], "unique": ["user_sk", "user_id"]},
    "fact_events": {
        "not_null": ["event_id"],
        "unique": ["event_id"],
        "relationships": [("user_sk", "dim_users", "user_sk"), ("product_sk", "dim_products", "product_sk"),
                          ("event_type_sk", "dim_event_type", "event_type_sk")],
    },
    "fact_order_items": {
        "not_null": ["order_items_id"],
        "unique": ["order_items_id"],
        "relationships": [("user_sk", "dim_users", "user_sk"), ("product_sk", "dim_products", "product_sk"),
                          ("promo_sk", "dim_promos", "promo_sk"), ("order_status_sk", "dim_order_status", "order_status_sk"),
                          ("address_sk", "dim_addresses", "address_sk"),
                          ("shipping_service_sk", "dim_shipping_service", "shipping_service_sk")],
    },
    "product_price_history": {"not_null": ["product_id"], "unique": ["product_id"]},
}

# Source freshness limits in days, as declared; the error limit is the lower
# one, so a stale table is an error before it could be a warning.
FRESHNESS_WARN_DAYS = 500
FRESHNESS_ERROR_DAYS = 400


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- checks as Spark SQL ---------------------------------------------------------
# Each declared check becomes one SELECT; a report is their UNION ALL, parsed and
# analysed once by ``spark.sql`` with the tables passed as DataFrame parameters.

_VIOLATION_SQL = {
    "not_null": "{c} IS NULL",
    "no_empty_strings": "trim(coalesce(CAST({c} AS STRING), '')) = ''",
    "positive_values": "coalesce({c} < 0, false)",
}


def _i(name: str) -> str:
    return f"`{name}`"


def _lit(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _violations(pairs: list[tuple[str, str]]) -> list[tuple[str | None, str, str]]:
    """Column, check and the aggregate that counts its violations, for row-level checks given as (check, column)."""
    return [(col, check, f"count_if({_VIOLATION_SQL[check].format(c=_i(col))})") for check, col in pairs]


def _fused_checks_sql(table: str, counts: list[tuple[str | None, str, str]]) -> str:
    """One row per (column, check, aggregate), all from a single scan of the table."""
    aggs = ", ".join(f"{aggregate} AS c{i}" for i, (_, _, aggregate) in enumerate(counts))
    stacked = ", ".join(f"CAST({_lit(col)} AS STRING), {_lit(check)}, c{i}" for i, (col, check, _) in enumerate(counts))
    return (f"SELECT {_lit(table)} AS table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures "
            f"FROM (SELECT stack({len(counts)}, {stacked}) AS (column_name, check_name, failures) "
            f"FROM (SELECT {aggs} FROM {{{table}}}))")


def _count_sql(table: str, column: str, check: str, rows_sql: str) -> str:
    return (f"SELECT {_lit(table)} AS table_name, {_lit(column)} AS column_name, "
            f"{_lit(check)} AS check_name, CAST(count(*) AS BIGINT) AS failures FROM ({rows_sql})")


def _unique_rows_sql(table: str, col: str, where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return (f"SELECT {_i(col)} AS value, count(*) AS occurrences FROM {{{table}}} "
            f"WHERE {_i(col)} IS NOT NULL{extra} GROUP BY {_i(col)} HAVING count(*) > 1")


def _accepted_rows_sql(table: str, col: str, values) -> str:
    listed = ", ".join(_lit(v) for v in values)
    return (f"SELECT {_i(col)} AS value, count(*) AS occurrences FROM {{{table}}} "
            f"WHERE {_i(col)} IS NOT NULL AND {_i(col)} NOT IN ({listed}) GROUP BY {_i(col)}")


def _orphan_rows_sql(child: str, col: str, parent: str, field: str) -> str:
    return (f"SELECT ch.{_i(col)} FROM {{{child}}} ch LEFT ANTI JOIN "
            f"(SELECT {_i(field)} AS parent_key FROM {{{parent}}} WHERE {_i(field)} IS NOT NULL) pa "
            f"ON ch.{_i(col)} = pa.parent_key WHERE ch.{_i(col)} IS NOT NULL")


def failing_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """The raw rows behind the failed row checks: one row per failing row, column and check.

    One scan per table lists the checks that each row fails. Exact copies of a row
    share its key and load time and give one output row with their number in
    ``copies``, so the copies of a table, column and check add up to what its report counts.
    """
    found = []
    for table in RAW_TABLES:
        declared = DECLARED_CHECKS[table]
        rules = [(check, col, sql.format(c=_i(col))) for check, sql in _VIOLATION_SQL.items() for col in declared.get(check, [])]
        rules += [("accepted_values", col, f"{_i(col)} NOT IN ({', '.join(map(_lit, values))})") for col, values in declared.get("accepted_values", [])]
        failed = [F.when(F.expr(violation), F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"))) for check, col, violation in rules]
        row_id = RAW_KEYS[table][0]
        product = F.col("product_id") if len(RAW_KEYS[table]) > 1 else F.lit(None).cast("string")
        rows = raw[table].select(F.lit(table).alias("table_name"), F.explode(F.array_compact(F.array(*failed))).alias("failed"),
                                 F.col(row_id).alias("row_id"), product.alias("line_product_id"), F.col(SYNCED).alias("synced_at"))
        found.append(rows.groupBy("table_name", "failed.column_name", "failed.check_name", "row_id", "line_product_id", "synced_at").agg(F.count("*").alias("copies")))
    return _union(found)


# Checks of several columns of a row: the table, the check and the rows that fail it.
_ROW_RULES = {
    "int_order_items_promos": ("line_amounts", "shipping_cost_order < 0 OR shipping_cost_unit < 0 OR shipping_cost_line < 0 "
                               "OR promo_amount_order < 0 OR promo_amount_unit < 0 OR promo_amount_line < 0"),
    "stg_orders": ("temporal_coherence", "estimated_delivery_at < order_created_at OR delivered_at < order_created_at"),
}


def _run_sql(spark, parts: list[str], tables: dict[str, DataFrame]) -> DataFrame:
    text = "\nUNION ALL\n".join(parts)
    used = {name: tables[name] for name in tables if "{" + name + "}" in text}
    return spark.sql(text, **used)


def _session(tables: dict[str, DataFrame]):
    return next(iter(tables.values())).sparkSession


def _row_pairs(table: str, names: tuple[str, ...]) -> list[tuple[str, str]]:
    declared = DECLARED_CHECKS[table]
    return [(name, col) for name in names for col in declared.get(name, [])]


def raw_row_check_report(raw: dict[str, DataFrame], check: str) -> DataFrame:
    """(table_name, column_name, failures) of one row-level check over the raw tables."""
    parts = [_fused_checks_sql(t, _violations(pairs)) for t in RAW_TABLES if (pairs := _row_pairs(t, (check,)))]
    return _run_sql(_session(raw), parts, raw).select("table_name", "column_name", "failures")


def check_not_null_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every raw column declared not null (36 rows, zeros included)."""
    return raw_row_check_report(raw, "not_null")


def check_no_empty_strings(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per declared raw text column that are NULL, empty or only spaces (19 rows)."""
    return raw_row_check_report(raw, "no_empty_strings")


def check_non_negative(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows below zero per declared raw amount or count column (8 rows)."""
    return raw_row_check_report(raw, "positive_values")


def check_unique_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of each raw table's declared unique key, with their row counts."""
    parts = [
        f"SELECT {_lit(t)} AS table_name, CAST(value AS STRING) AS key_value, CAST(occurrences AS BIGINT) AS occurrences "
        f"FROM ({_unique_rows_sql(t, col)})"
        for t in RAW_TABLES for col in DECLARED_CHECKS[t].get("unique", [])
    ]
    return _run_sql(_session(raw), parts, raw)


def check_accepted_values_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside each declared accepted list, with their row counts (booleans as 'true'/'false')."""
    parts = [
        f"SELECT {_lit(t)} AS table_name, {_lit(col)} AS column_name, lower(CAST(value AS STRING)) AS value, "
        f"CAST(occurrences AS BIGINT) AS occurrences FROM ({_accepted_rows_sql(t, col, values)})"
        if isinstance(values[0], bool) else
        f"SELECT {_lit(t)} AS table_name, {_lit(col)} AS column_name, CAST(value AS STRING) AS value, "
        f"CAST(occurrences AS BIGINT) AS occurrences FROM ({_accepted_rows_sql(t, col, values)})"
        for t, declared in DECLARED_CHECKS.items() for col, values in declared.get("accepted_values", [])
    ]
    return _run_sql(_session(tables), parts, tables)


def _relationships() -> list[tuple[str, str, str, str]]:
    return [(t, c, p, f) for t, declared in DECLARED_CHECKS.items() for c, p, f in declared.get("relationships", [])]


def check_relationships_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows without a parent for each of the 28 declared relationships."""
    parts = [
        f"SELECT {_lit(t)} AS child_table, {_lit(c)} AS child_column, {_lit(p)} AS parent_table, "
        f"{_lit(f)} AS parent_column, CAST(count(*) AS BIGINT) AS failures FROM ({_orphan_rows_sql(t, c, p, f)})"
        for t, c, p, f in _relationships()
    ]
    return _run_sql(_session(tables), parts, tables)


def check_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """All 251 declared checks as one report: (table_name, column_name, check_name, failures, status).

    ``tables`` holds the seven raw tables and every table the warehouse writes.
    unique and accepted_values count offending distinct values; the others
    count offending rows. Unique on the product history counts open versions.
    The whole suite is one Spark SQL query: one fused scan per table for the
    row-level and accepted-values checks, one aggregation per unique check and
    one anti-join per relationship.
    """
    parts = []
    for table, declared in DECLARED_CHECKS.items():
        counts = _violations(_row_pairs(table, ("not_null", "no_empty_strings", "positive_values")))
        for col, values in declared.get("accepted_values", []):
            counts.append((col, "accepted_values", f"count(DISTINCT CASE WHEN {_i(col)} NOT IN ({', '.join(map(_lit, values))}) THEN {_i(col)} END)"))
        if table in _ROW_RULES:
            check, failing = _ROW_RULES[table]
            counts.append((None, check, f"count_if({failing})"))
        if counts:
            parts.append(_fused_checks_sql(table, counts))
        for col in declared.get("unique", []):
            scope = "valid_to IS NULL" if table == "product_price_history" else ""
            parts.append(_count_sql(table, col, "unique", _unique_rows_sql(table, col, scope)))
    for t, c, p, f in _relationships():
        parts.append(_count_sql(t, c, "relationships", _orphan_rows_sql(t, c, p, f)))
    report = _run_sql(_session(tables), parts, tables)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def suite_failed(report: DataFrame) -> bool:
    """True when any check of a suite report failed."""
    return report.where(F.col("status") == "fail").limit(1).count() > 0


class ChecksFailed(Exception):
    """A check run ended with at least one failed check; its report is stored."""


def run_check_suite(tables: dict[str, DataFrame], report_path: str) -> DataFrame:
    """Store the suite's full report as Parquet, then raise ``ChecksFailed`` if any check failed.

    Returns the stored report when every check passed.
    """
    check_suite(tables).write.parquet(report_path)
    report = _session(tables).read.parquet(report_path)
    if suite_failed(report):
        raise ChecksFailed(f"data checks failed, see {report_path}")
    return report


def check_run_summary(report: DataFrame, run_failed: bool) -> DataFrame:
    """Checks, failed checks and failures per table of a stored report, with how the run ended."""
    return report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("status") == "fail").alias("failed_checks"),
        F.sum("failures").cast("bigint").alias("failures"),
    ).withColumn("run_status", F.lit("failed" if run_failed else "passed"))


def check_surrogate_key_collisions(raw_addresses: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Keys that two or more distinct business tuples hash to.

    NULL and '' are different parts; joining parts with '-' lets ('a-b', 'c')
    and ('a', 'b-c') collide, and such pairs are reported here.
    """
    zipcode = F.col("zipcode").cast("string")
    specs = [
        ("state_sk", raw_addresses, [F.col("country"), F.col("state")]),
        ("zipcode_sk", raw_addresses, [F.col("country"), F.col("state"), zipcode]),
        ("order_items_id", raw_order_items, [F.col("order_id"), F.col("product_id")]),
    ]
    frames = []
    for name, df, parts in specs:
        tuples = df.select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).distinct()
        keyed = tuples.select(surrogate_key(*[f"p{i}" for i in range(len(parts))]).alias("key_value"))
        frames.append(
            keyed.groupBy("key_value").agg(F.count(F.lit(1)).cast("bigint").alias("tuples"))
            .where(F.col("tuples") > 1)
            .select(F.lit(name).alias("key_name"), "key_value", "tuples"))
    return _union(frames)


def source_freshness(raw: dict[str, DataFrame], as_of: dt.datetime, warn_days: float = FRESHNESS_WARN_DAYS,
                     error_days: float = FRESHNESS_ERROR_DAYS) -> DataFrame:
    """Age of each raw table's latest load, graded 'error', 'warn' or 'pass' (error tested first)."""
    as_of_micros = F.unix_micros(instant(as_of))
    frames = []
    for table in RAW_TABLES:
        frames.append(raw[table].agg(F.max(SYNCED).alias("max_synced")).select(
            F.lit(table).alias("table_name"), "max_synced"))
    ages = _union(frames).withColumn(
        "age_days", (as_of_micros - F.unix_micros("max_synced")).cast("double") / F.lit(86_400_000_000.0))
    status = (
        F.when(F.col("age_days").isNull(), F.lit("error"))
        .when(F.col("age_days") > error_days, F.lit("error"))
        .when(F.col("age_days") > warn_days, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return ages.select("table_name", "max_synced", "age_days", status.alias("status"))
