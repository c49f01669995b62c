"""Declared integrity rules evaluated as DataFrame jobs.

A file table cannot refuse a bad row on insert, so every rule of the model becomes a
check that finds the rows breaking it. Each rule has one name, ``kind:columns``:
``not_null:city``, ``unique:product_id,store_id``, ``references:order_id->sales_orders``,
``allowed:status``, ``range:quantity``, ``length:name``, ``fits:unit_price`` and
``order:ends_on>=starts_on``. As in SQL, a null passes every rule but ``not_null``.
Checks count distinct rows: exact repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.model import SPECS, TABLES, Bound, TableSpec

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A rule a single row can break, with the condition that is true when it does."""

    table: str
    name: str
    broken: Column


def row_key(spec: TableSpec) -> Column:
    """The row's declared key values as text joined by commas; a null part is left empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key])


def apply_defaults(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Fill the declared defaults where the value is null or the column is missing.

    Only ``order_lines.discount_pct`` (0.00) and ``campaign_contacts.responded`` (false)
    have defaults; every other column and every non-null value is left as it is.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    types = dict(spec.columns)
    filled = {}
    for column, value in spec.defaults.items():
        default = F.lit(value).cast(types[column])
        filled[column] = F.coalesce(F.col(column), default) if column in df.columns else default
    return df.withColumns(filled) if filled else df


def bound_broken(b: Bound) -> Column:
    c = F.col(b.column)
    low = F.lit(b.low)
    ok = c > low if b.strict_low else c >= low
    if b.high is not None:
        ok = ok & (c <= F.lit(b.high))
    return c.isNotNull() & ~ok


def fits_broken(column: str, precision: int, scale: int) -> Column:
    c = F.col(column)
    limit = F.lit(Decimal(10) ** (precision - scale))
    return c.isNotNull() & ((F.abs(c) >= limit) | (c != F.round(c, scale)))


def row_rules(spec: TableSpec) -> list[RowRule]:
    """Every rule of ``spec`` decidable on one row, in a fixed order."""
    rules = [RowRule(spec.name, f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    for column, values in spec.allowed.items():
        c = F.col(column)
        rules.append(RowRule(spec.name, f"allowed:{column}", c.isNotNull() & ~c.isin(*values)))
    for b in spec.bounds:
        rules.append(RowRule(spec.name, f"range:{b.column}", bound_broken(b)))
    for column, limit in spec.lengths.items():
        rules.append(RowRule(spec.name, f"length:{column}", F.char_length(F.col(column)) > limit))
    for column, (p, s) in spec.fits.items():
        rules.append(RowRule(spec.name, f"fits:{column}", fits_broken(column, p, s)))
    for later, earlier in spec.ordered:
        rules.append(RowRule(spec.name, f"order:{later}>={earlier}", F.col(later) < F.col(earlier)))
    return rules


def unique_rule(spec: TableSpec) -> str:
    return f"unique:{','.join(spec.key)}"


def reference_rule(column: str, parent: str) -> str:
    return f"references:{column}->{parent}"


def _key_present(spec: TableSpec) -> Column:
    present = F.lit(True)
    for k in spec.key:
        present = present & F.col(k).isNotNull()
    return present


def conflicting_keys(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Non-null key values held by two or more distinct rows, with how many."""
    return (
        rows.filter(_key_present(spec))
        .groupBy(*spec.key)
        .agg(F.count("*").alias("distinct_rows"))
        .filter(F.col("distinct_rows") > 1)
    )


def _distinct(t: Tables, spec: TableSpec) -> DataFrame:
    return apply_defaults(t[spec.name].distinct(), spec)


def check_not_null(t: Tables) -> DataFrame:
    """Rows missing a required value: table, row key and the empty column, once per combination."""
    parts = []
    for spec in TABLES:
        required = [c for c in spec.required if c not in spec.defaults]
        empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        parts.append(
            t[spec.name]
            .select(F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), empty.alias("_empty"))
            .filter(F.size("_empty") > 0)
            .select("table_name", "row_key", F.explode("_empty").alias("column_name"))
        )
    return _union(parts).distinct()


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values stored more than once, with stored and distinct row counts."""
    parts = []
    for spec in TABLES:
        # Null keys are never reported, so they are dropped before the shuffle on the key.
        stored = t[spec.name].filter(_key_present(spec))
        # Most keys occur once: only rows of the others are compared as a whole.
        same_key = Window.partitionBy(*spec.key)
        repeated = stored.repartition(*spec.key).withColumn("_rows", F.count("*").over(same_key)).filter("_rows > 1")
        per_row = repeated.groupBy(*stored.columns).agg(F.count("*").alias("_n"))
        parts.append(
            per_row.groupBy(*spec.key)
            .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(spec.name).alias("table_name"),
                row_key(spec).alias("key_value"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
    return _union(parts)


def _orphans(t: Tables, spec: TableSpec, column: str, parent: str, parent_column: str) -> DataFrame:
    """Per orphan value: how many distinct child rows carry it.

    Distinct child rows are counted per value first, so a value on millions of rows
    meets the parent keys as a single row.
    """
    per_value = (
        t[spec.name].distinct().filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_rows"))
    )
    keys = t[parent].select(F.col(parent_column).alias(column)).distinct()
    return per_value.join(keys, column, "left_anti")


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphan rows and values for every declared reference, zero counts included."""
    parts = []
    for spec in TABLES:
        for ref in spec.references:
            orphans = _orphans(t, spec, ref.column, ref.parent, ref.parent_column)
            parts.append(
                orphans.agg(
                    F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.count("*").alias("orphan_values"),
                ).select(
                    F.lit(spec.name).alias("child_table"),
                    F.lit(ref.column).alias("child_column"),
                    F.lit(ref.parent).alias("parent_table"),
                    "orphan_rows",
                    "orphan_values",
                )
            )
    return _union(parts)


def check_allowed_values(t: Tables) -> DataFrame:
    """Every non-null value outside its column's list, exactly as stored, with its distinct row count."""
    parts = []
    for spec in TABLES:
        if not spec.allowed:
            continue
        rows = t[spec.name].distinct()
        for column, values in spec.allowed.items():
            c = F.col(column)
            parts.append(
                rows.filter(c.isNotNull() & ~c.isin(*values))
                .groupBy(c.alias("value"))
                .agg(F.count("*").alias("rows"))
                .select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
            )
    return _union(parts)


def _counted(spec: TableSpec, rows: DataFrame, checks: list[tuple[str, str, Column]], label: str) -> DataFrame:
    """One row per check of one table: ``(table_name, column_name, label, violations)``, in one pass."""
    counts = rows.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(spec.name).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.lit(text).alias(label),
                        F.col(f"_c{i}").cast("bigint").alias("violations"),
                    )
                    for i, (column, text, _) in enumerate(checks)
                ]
            )
        ).alias("r")
    ).select("r.*")


def check_ranges(t: Tables) -> DataFrame:
    """Distinct rows breaking each declared numeric bound, one row per bound."""
    parts = []
    for spec in TABLES:
        if spec.bounds:
            checks = [(b.column, b.text, bound_broken(b)) for b in spec.bounds]
            parts.append(_counted(spec, t[spec.name].distinct(), checks, "bound"))
    return _union(parts)


def check_type_fit(t: Tables) -> DataFrame:
    """Distinct rows whose text is longer than its limit or whose price does not fit its decimal."""
    parts = []
    for spec in TABLES:
        checks = [(c, f"{n} characters", F.char_length(F.col(c)) > n) for c, n in spec.lengths.items()]
        checks += [(c, f"decimal({p},{s})", fits_broken(c, p, s)) for c, (p, s) in spec.fits.items()]
        if checks:
            parts.append(_counted(spec, t[spec.name].distinct(), checks, "limit"))
    return _union(parts)


def check_castable(raw: DataFrame, spec: TableSpec | str) -> DataFrame:
    """For a table read as raw text (``load_table(..., raw=True)``), count distinct rows per
    declared column whose non-null value cannot be read as the declared type.

    Impossible dates, non-numbers and numbers too wide for their decimal fail; extra
    decimal places do not, they round (5.025 reads as 5.03 in a decimal(10,2)).
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    c = F.col
    checks = [
        (name, dtype.simpleString(), c(name).isNotNull() & c(name).try_cast(dtype).isNull())
        for name, dtype in spec.columns
        if name in raw.columns
    ]
    return _counted(spec, raw.distinct(), checks, "declared_type")


def check_campaign_dates(t: Tables) -> DataFrame:
    """Campaigns that end before they start."""
    return (
        t["campaigns"]
        .filter(F.col("ends_on") < F.col("starts_on"))
        .select("campaign_id", "starts_on", "ends_on")
        .distinct()
    )


def validate_model(t: Tables, strict: bool = False) -> DataFrame:
    """Violations of every declared rule per table, zero counts included.

    Row rules of a table are counted in one pass over its distinct rows; key
    uniqueness counts key values held by two or more distinct rows; references count
    distinct child rows whose non-null key is absent from the whole raw parent. In
    strict mode the job raises when any rule is broken, before anything is written.
    """
    parts = []
    for spec in TABLES:
        rows = _distinct(t, spec)
        rules = row_rules(spec)
        counts = rows.agg(*[F.count_if(r.broken).alias(f"_c{i}") for i, r in enumerate(rules)])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(spec.name).alias("table_name"),
                                F.lit(r.name).alias("rule"),
                                F.col(f"_c{i}").cast("bigint").alias("violations"),
                            )
                            for i, r in enumerate(rules)
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
        parts.append(
            conflicting_keys(spec, t[spec.name].distinct())
            .agg(F.count("*").alias("violations"))
            .select(F.lit(spec.name).alias("table_name"), F.lit(unique_rule(spec)).alias("rule"), "violations")
        )
        for ref in spec.references:
            parts.append(
                _orphans(t, spec, ref.column, ref.parent, ref.parent_column)
                .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations"))
                .select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(reference_rule(ref.column, ref.parent)).alias("rule"),
                    "violations",
                )
            )
    report = _union(parts)
    if strict:
        broken = report.filter(F.col("violations") > 0).collect()
        if broken:
            listed = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in broken)
            raise ValueError(f"the model breaks its declared rules: {listed}")
    return report


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_key(spec: TableSpec) -> str:
    return "concat_ws(',', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in spec.key) + ")"


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _sql_bound(b: Bound) -> str:
    ok = f"{b.column} {'>' if b.strict_low else '>='} {b.low}"
    if b.high is not None:
        ok += f" AND {b.column} <= {b.high}"
    return f"{b.column} IS NOT NULL AND NOT ({ok})"


CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{s.name}' AS table_name, {_sql_key(s)} AS row_key, '{c}' AS column_name FROM {s.name} WHERE {c} IS NULL"
    for s in TABLES
    for c in s.required
    if c not in s.defaults
)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, {_sql_key(s)} AS key_value, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT ({', '.join(s.column_names)})) AS BIGINT) AS distinct_rows FROM {s.name} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in s.key)} GROUP BY {', '.join(s.key)} HAVING count(*) > 1"
    for s in TABLES
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT {r.column}) AS BIGINT) AS orphan_values "
    f"FROM (SELECT DISTINCT * FROM {s.name}) c WHERE {r.column} IS NOT NULL "
    f"AND {r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL)"
    for s in TABLES
    for r in s.references
)

CHECK_ALLOWED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM (SELECT DISTINCT * FROM {s.name}) x WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(v)}) GROUP BY {c}"
    for s in TABLES
    for c, v in s.allowed.items()
)

CHECK_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{b.column}' AS column_name, '{b.text}' AS bound, "
    f"CAST(count(*) FILTER (WHERE {_sql_bound(b)}) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM {s.name}) x"
    for s in TABLES
    for b in s.bounds
)

CHECK_TYPE_FIT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, '{n} characters' AS \"limit\", "
        f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM {s.name}) x"
        for s in TABLES
        for c, n in s.lengths.items()
    ]
    + [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, 'decimal({p},{sc})' AS \"limit\", "
        f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND abs({c}) >= {10 ** (p - sc)}) AS BIGINT) AS violations "
        f"FROM (SELECT DISTINCT * FROM {s.name}) x"
        for s in TABLES
        for c, (p, sc) in s.fits.items()
    ]
)

CHECK_CAMPAIGN_DATES_SQL = (
    "SELECT DISTINCT campaign_id, starts_on, ends_on FROM campaigns WHERE ends_on < starts_on"
)



def _sql_row_rules(s: TableSpec) -> list[tuple[str, str]]:
    rules = [(f"not_null:{c}", f"{c} IS NULL") for c in s.required if c not in s.defaults]
    rules += [(f"not_null:{c}", "false") for c in s.required if c in s.defaults]
    rules += [(f"allowed:{c}", f"{c} IS NOT NULL AND {c} NOT IN ({_sql_list(v)})") for c, v in s.allowed.items()]
    rules += [(f"range:{b.column}", _sql_bound(b)) for b in s.bounds]
    rules += [(f"length:{c}", f"length({c}) > {n}") for c, n in s.lengths.items()]
    rules += [(f"fits:{c}", f"{c} IS NOT NULL AND abs({c}) >= {10 ** (p - sc)}") for c, (p, sc) in s.fits.items()]
    rules += [(f"order:{a}>={b}", f"{a} < {b}") for a, b in s.ordered]
    return rules


def _sql_unique(s: TableSpec) -> str:
    keys = ", ".join(s.key)
    present = " AND ".join(f"{k} IS NOT NULL" for k in s.key)
    return (
        f"SELECT '{s.name}' AS table_name, 'unique:{','.join(s.key)}' AS rule, CAST(count(*) AS BIGINT) AS violations "
        f"FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {s.name}) d WHERE {present} GROUP BY {keys} HAVING count(*) > 1) c"
    )


VALIDATE_MODEL_SQL = " UNION ALL ".join(
    [
        f"SELECT '{s.name}' AS table_name, '{name}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations "
        f"FROM (SELECT DISTINCT * FROM {s.name}) x"
        for s in TABLES
        for name, cond in _sql_row_rules(s)
    ]
    + [_sql_unique(s) for s in TABLES]
    + [
        f"SELECT '{s.name}' AS table_name, 'references:{r.column}->{r.parent}' AS rule, CAST(count(*) AS BIGINT) AS violations "
        f"FROM (SELECT DISTINCT * FROM {s.name}) c WHERE {r.column} IS NOT NULL "
        f"AND {r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL)"
        for s in TABLES
        for r in s.references
    ]
)
