"""Data quality checks per table and release quarter.

Each check is one grouped aggregate keyed by source_quarter over a table,
so every quarter of every table is checked in a single pass; per-column
results are unpivoted into long report rows. Distinct counts go through a
(quarter, column, value) aggregate with map-side combining rather than
several COUNT DISTINCTs, which would expand every row once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.functions.columns import is_number_text, parse_timestamp, parse_yyyymmdd
from quarterlens.functions.tasks import task_count
from quarterlens.operators.clean import clean_table, missing_columns, normalize_column_names, unexpected_columns
from quarterlens.rules.contracts import CONTRACTS, PARTITION_COLUMN

Q = PARTITION_COLUMN

# Raw date columns by clean name, with their text layout.
DATE_CHECKS = {
    "sub": [("report_period", "date"), ("filing_date", "date"), ("accepted", "timestamp")],
    "num": [("report_date", "date")],
}

# Numeric columns by clean name.
NUMERIC_CHECKS = {
    "sub": ["fiscal_year"],
    "num": ["reported_value", "quarters"],
    "pre": ["line_number", "report_number", "is_parenthetical", "report_file"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != Q]


# ---------------------------------------------------------------- per column counts


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and percentage (2 decimals, half-even) of every column per table and quarter."""
    frames = []
    for name, df in tables.items():
        cols = _data_columns(df)
        agg = df.groupBy(Q).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        long = agg.unpivot([Q, "_rows"], cols, "column_name", "null_count")
        frames.append(
            long.select(
                Q,
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
                F.bround(F.col("null_count") * 100.0 / F.col("_rows"), 2).alias("null_pct"),
            )
        )
    return _union(frames)


def _text_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(source_quarter, column_name, value) for the given columns, values as text."""
    return df.select(Q, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [Q], cols, "column_name", "value"
    )


def _distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per quarter and column: distinct non-NULL values, NULL count and rows."""
    long = _text_long(df, cols)
    per_value = long.groupBy(Q, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(Q, "column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.sum("_n").alias("row_count"),
    )


def _categoricals(name: str, df: DataFrame) -> list[str]:
    return [c for c in CONTRACTS[name].categoricals if c in df.columns]


def categorical_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values and NULL count of each categorical column per table and quarter."""
    frames = []
    for name, df in tables.items():
        cols = _categoricals(name, df)
        if not cols:
            continue
        d = _distinct_counts(df, cols)
        frames.append(
            d.select(Q, F.lit(name).alias("table_name"), "column_name",
                     F.col("distinct_values").cast("bigint").alias("distinct_values"),
                     F.col("null_count").cast("bigint").alias("null_count"))
        )
    return _union(frames)


def cardinality_profile(tables: dict[str, DataFrame], threshold: float = 0.5) -> DataFrame:
    """Flag categorical columns whose distinct values (NULL counting as one) over rows is at most 0.5."""
    frames = []
    for name, df in tables.items():
        cols = _categoricals(name, df)
        if not cols:
            continue
        d = _distinct_counts(df, cols)
        distinct = F.col("distinct_values") + (F.col("null_count") > 0).cast("bigint")
        frames.append(
            d.select(Q, F.lit(name).alias("table_name"), "column_name",
                     distinct.cast("bigint").alias("distinct_values"),
                     F.col("row_count").cast("bigint").alias("row_count"))
            .withColumn("flagged", F.col("distinct_values") / F.col("row_count") <= threshold)
        )
    return _union(frames)


def approx_cardinality_profile(tables: dict[str, DataFrame], threshold: float = 0.5, rsd: float = 0.015) -> DataFrame:
    """Cardinality profile from HyperLogLog++ sketches: one pass, no shuffle of values.

    Categorical values are unpivoted to (quarter, column, value) and one sketch
    is kept per quarter and column; partial aggregation happens before any
    shuffle, so only fixed-size sketches move. At rsd 0.015 a sketch has
    8,192 registers (standard error about 1.15%), putting a 5% error bound
    more than four standard errors out, whatever the number of rows.
    """
    frames = []
    for name, df in tables.items():
        cols = _categoricals(name, df)
        if not cols:
            continue
        long = _text_long(df, cols)
        agg = long.groupBy(Q, "column_name").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.approx_count_distinct("value", rsd).alias("_d"),
            F.max(F.col("value").isNull().cast("int")).alias("_null"),
        )
        frames.append(
            agg.select(
                Q,
                F.lit(name).alias("table_name"),
                "column_name",
                (F.col("_d") + F.col("_null")).cast("bigint").alias("approx_distinct"),
                F.col("_rows").cast("bigint").alias("row_count"),
            )
            .withColumn("distinct_ratio", F.col("approx_distinct") / F.col("row_count"))
            .withColumn("flagged", F.col("distinct_ratio") <= threshold)
        )
    return _union(frames)


def narrow_numeric_types(tables: dict[str, DataFrame], tolerance: float = 0.0005, by: tuple[str, ...] = (Q,)) -> DataFrame:
    """Smallest type holding each numeric column per table and quarter, or per other columns ``by``."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in NUMERIC_CHECKS.get(name, []) if c in df.columns]
        if not cols:
            continue
        aggs = []
        for c in cols:
            v = _numeric_value(df, c)
            aggs += [
                F.min(v).alias(f"{c}__min"),
                F.max(v).alias(f"{c}__max"),
                F.count_if(v != F.floor(v)).alias(f"{c}__frac"),
                F.max(F.abs(v - v.cast("float").cast("double"))).alias(f"{c}__err"),
            ]
        structs = []
        for c in cols:
            lo, hi = F.coalesce(f"{c}__min", F.lit(0.0)), F.coalesce(f"{c}__max", F.lit(0.0))
            whole = F.lit("double")
            for kind, bits in (("bigint", 63), ("int", 31), ("smallint", 15), ("tinyint", 7)):
                whole = F.when((lo >= -(2.0**bits)) & (hi < 2.0**bits), F.lit(kind)).otherwise(whole)
            kind = (
                F.when(F.col(f"{c}__frac") == 0, whole)
                .when(F.col(f"{c}__err") <= tolerance, F.lit("float"))
                .otherwise(F.lit("double"))
            )
            structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("narrow_type")))
        frames.append(
            df.groupBy(*by).agg(*aggs).select(*by, F.explode(F.array(*structs)).alias("s")).select(
                *by, F.lit(name).alias("table_name"), "s.column_name", "s.narrow_type"
            )
        )
    return _union(frames)


def numeric_ranges(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Type, rows, NULLs, minimum and maximum of some numeric columns of a table."""
    value = lambda c: F.col(c).cast("double")
    ranges = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("stored_type"),
            F.count("*").alias("rows"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.min(value(c)).alias("min_value"),
            F.max(value(c)).alias("max_value"),
        )
        for c in columns
    ]
    return df.agg(F.array(*ranges).alias("r")).select(F.lit(table).alias("table_name"), F.explode("r").alias("r")).select("table_name", "r.*")


def _numeric_value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, T.StringType):
        return F.when(is_number_text(F.col(c)), F.col(c).try_cast("double"))
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


# ---------------------------------------------------------------- duplicates


def _digest(values: list[Column]) -> list[Column]:
    """Two 64-bit hashes of some values and of which of them are NULL.

    A shuffle of these is narrow, however long the texts are. Different rows
    share both once in 10**14 times among 10**12 rows.
    """
    gaps = reduce(lambda x, y: x.bitwiseOR(y), [F.shiftleft(v.isNull().cast("long"), i) for i, v in enumerate(values)])
    return [F.xxhash64(gaps, *values).alias("hash"), F.xxhash64(F.lit(1), gaps, *values).alias("other_hash")]


def _repeat_counts(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """How whole rows and keys repeat within a quarter: ``surplus_rows`` (rows minus distinct rows), ``repeated_keys``
    (rows whose key occurs more than once; NULL without keys).

    Each row sends its digests once. Equal rows have equal keys, so rows dealt by
    key are counted where they arrive. Few rows repeat: counting before the
    shuffle would hold nearly every row of a task and save nothing.
    """
    columns = [F.col(c) for c in _data_columns(df)]
    row, other = _digest(columns)
    key = _digest([F.col(k) for k in keys]) if keys else [row, other]
    digests = df.select(Q, key[0].alias("key"), key[1].alias("other_key"), row.alias("row"))
    rows = digests.repartition(task_count(df), "key", "other_key").groupBy(Q, "key", "other_key", "row").agg(F.count("*").alias("n"))
    found = rows.groupBy(Q, "key", "other_key").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("surplus"))
    repeated = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)) if keys else F.lit(None).cast("bigint")
    return found.groupBy(Q).agg(F.sum("surplus").alias("surplus_rows"), repeated.alias("repeated_keys"))


def _keys(name: str, df: DataFrame) -> list[str] | None:
    """The business key of a table; None if the table lacks a column of it."""
    keys = CONTRACTS[name].keys
    return keys if all(k in df.columns for k in keys) else None


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows per table and quarter (NULL equals NULL)."""
    surplus = F.col("surplus_rows")
    return _union([
        _repeat_counts(df, _keys(name, df)).select(
            Q, F.lit(name).alias("table_name"), surplus.alias("duplicate_rows"), (surplus == 0).alias("passed")
        )
        for name, df in tables.items()
    ])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose business key occurs more than once, per table and quarter; NULL without the key's columns."""
    repeated = F.col("repeated_keys")
    return _union([
        _repeat_counts(df, _keys(name, df)).select(
            Q, F.lit(name).alias("table_name"), repeated.alias("duplicate_key_rows"),
            F.coalesce(repeated == 0, F.lit(False)).alias("passed"),
        )
        for name, df in tables.items()
    ])


# ---------------------------------------------------------------- raw value checks


def invalid_dates(raw_renamed: dict[str, DataFrame]) -> DataFrame:
    """Unusable date values (NULL or unparseable) per date column, on raw text renamed to clean names."""
    frames = []
    for name, checks in DATE_CHECKS.items():
        if name not in raw_renamed:
            continue
        df = raw_renamed[name]
        present = [(c, kind) for c, kind in checks if c in df.columns]
        if not present:
            continue
        aggs = [F.count_if(_invalid_date(df, c, kind)).alias(c) for c, kind in present]
        agg = df.groupBy(Q).agg(*aggs)
        cols = [c for c, _ in present]
        frames.append(
            agg.unpivot([Q], cols, "column_name", "invalid_count").select(
                Q, F.lit(name).alias("table_name"), "column_name",
                F.col("invalid_count").cast("bigint").alias("invalid_count"),
            ).withColumn("passed", F.col("invalid_count") == 0)
        )
    return _union(frames)


def _invalid_date(df: DataFrame, c: str, kind: str, ref: Column | None = None) -> Column:
    """NULL or unparseable; a column already typed as a date or timestamp is invalid only when NULL."""
    col = F.col(c) if ref is None else ref
    if not isinstance(df.schema[c].dataType, T.StringType):
        return col.isNull()
    parsed = parse_yyyymmdd(col) if kind == "date" else parse_timestamp(col)
    return parsed.isNull()


def _invalid_numeric(df: DataFrame, c: str, ref: Column | None = None) -> Column:
    col = F.col(c) if ref is None else ref
    dt = df.schema[c].dataType
    if isinstance(dt, T.StringType):
        return col.isNull() | ~F.coalesce(is_number_text(col), F.lit(False)) | F.isnan(col.try_cast("double"))
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def invalid_numerics(raw_renamed: dict[str, DataFrame]) -> DataFrame:
    """Non-numeric values per numeric column, on raw values renamed to clean names."""
    frames = []
    for name, cols in NUMERIC_CHECKS.items():
        if name not in raw_renamed:
            continue
        df = raw_renamed[name]
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        agg = df.groupBy(Q).agg(*[F.count_if(_invalid_numeric(df, c)).alias(c) for c in present])
        frames.append(
            agg.unpivot([Q], present, "column_name", "invalid_count").select(
                Q, F.lit(name).alias("table_name"), "column_name",
                F.col("invalid_count").cast("bigint").alias("invalid_count"),
            ).withColumn("passed", F.col("invalid_count") == 0)
        )
    return _union(frames)


# ---------------------------------------------------------------- schema


def schema_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing and unexpected columns of each raw table against its contract."""
    spark = next(iter(raw.values())).sparkSession
    rows = []
    for name, df in raw.items():
        renamed = normalize_column_names(df, name)
        missing = missing_columns(renamed, CONTRACTS[name])
        unexpected = unexpected_columns(renamed, CONTRACTS[name])
        rows.append((name, missing, unexpected, not missing))
    return spark.createDataFrame(
        rows, "table_name string, missing array<string>, unexpected array<string>, passed boolean"
    )


# ---------------------------------------------------------------- reports


def _count_entries(schema_df: DataFrame, table: str, stage: str, ref) -> tuple[list[Column], list[tuple]]:
    """Aggregates (NULLs, invalid dates, invalid numbers) of one stage and their report labels."""
    cols = _data_columns(schema_df)
    dates = [(c, k) for c, k in DATE_CHECKS.get(table, []) if c in schema_df.columns]
    numerics = [c for c in NUMERIC_CHECKS.get(table, []) if c in schema_df.columns]
    aggs, entries = [], []
    for c in cols:
        aggs.append(F.count_if(ref(c).isNull()).alias(f"{stage}__n__{c}"))
        entries.append((stage, "null_count", c, f"{stage}__n__{c}"))
    for c, k in dates:
        aggs.append(F.count_if(_invalid_date(schema_df, c, k, ref(c))).alias(f"{stage}__d__{c}"))
        entries.append((stage, "invalid_dates", c, f"{stage}__d__{c}"))
    for c in numerics:
        aggs.append(F.count_if(_invalid_numeric(schema_df, c, ref(c))).alias(f"{stage}__v__{c}"))
        entries.append((stage, "invalid_numerics", c, f"{stage}__v__{c}"))
    return aggs, entries


def _stage_checks(df: DataFrame, table: str, stage: str) -> DataFrame:
    """Every check of one table at one stage, as report rows."""
    aggs, entries = _count_entries(df, table, stage, F.col)
    rows = [(check, column, F.col(name)) for _, check, column, name in entries]
    # The schema check needs no data: its value rides along as a literal.
    rows.append(("schema_missing", None, F.lit(len(missing_columns(df, CONTRACTS[table])))))
    repeats = [("duplicate_rows", None, F.col("surplus_rows")), ("duplicate_key_rows", None, F.col("repeated_keys"))]
    out = [_report_rows(df.groupBy(Q).agg(*aggs), rows), _report_rows(_repeat_counts(df, _keys(table, df)), repeats)]
    if columns := _categoricals(table, df):
        values = _distinct_counts(df, columns)
        out.append(values.select(Q, F.lit("distinct_values").alias("check_name"), "column_name", F.col("distinct_values").alias("value")))
    return _union(out).withColumn("stage", F.lit(stage))


def _report_rows(found: DataFrame, rows: list[tuple[str, str | None, Column]]) -> DataFrame:
    """A row per quarter and (check, column, value)."""
    structs = [
        F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"), value.cast("bigint").alias("value"))
        for check, column, value in rows
    ]
    return found.select(Q, F.explode(F.array(*structs)).alias("row")).select(Q, "row.*")


def table_checks(raw: DataFrame, table: str, clean: DataFrame | None = None) -> DataFrame:
    """Every check of one table at both stages; ``clean`` are its clean rows, if they are stored already."""
    clean = clean_table(raw, table, check=False) if clean is None else clean
    out = _union([_stage_checks(normalize_column_names(raw, table), table, "raw"), _stage_checks(clean, table, "clean")])
    always = F.col("check_name").isin("null_count", "distinct_values")
    return out.select(
        Q, F.lit(table).alias("table_name"), "stage", "check_name", "column_name", "value",
        F.when(always, F.lit(True)).otherwise(F.coalesce(F.col("value") == 0, F.lit(False))).alias("passed"),
    )


def validation_report(raw: dict[str, DataFrame], clean: dict[str, DataFrame] | None = None) -> DataFrame:
    """All checks in long form for the 'raw' (renamed text) and 'clean' stages of every table.

    With stored ``clean`` tables, no value is cleaned again.
    """
    return _union([table_checks(df, name, (clean or {}).get(name)) for name, df in raw.items()])


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, NULL cells and duplicate counts of each clean table per quarter.

    Two passes per table: one aggregate for rows and NULL cells, one shuffle of
    digests for both duplicate counts.
    """
    frames = []
    for name, df in tables.items():
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
        base = df.groupBy(Q).agg(F.count(F.lit(1)).alias("row_count"), F.sum(nulls).alias("null_cells"))
        repeats = _repeat_counts(df, _keys(name, df)).select(
            Q, F.col("surplus_rows").alias("duplicate_rows"), F.col("repeated_keys").alias("duplicate_key_rows")
        )
        frames.append(
            base.join(repeats, Q, "left").select(
                Q, F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                F.col("null_cells").cast("bigint").alias("null_cells"), "duplicate_rows", "duplicate_key_rows",
            )
        )
    return _union(frames)


# ---------------------------------------------------------------- referential integrity


def filing_id_duplicates(filings: DataFrame) -> DataFrame:
    """Per quarter: rows, surplus filing_id copies, pass flag."""
    per_id = filings.groupBy(Q, "filing_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy(Q)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_ids"))
        .withColumn("passed", F.col("duplicate_ids") == 0)
    )


def orphan_child_rows(filings: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per quarter and child table: rows whose filing is missing from that quarter's filings."""
    ids = filings.select(Q, "filing_id").distinct()
    frames = []
    for name, child in children.items():
        c = child.select(Q, "filing_id")
        totals = c.groupBy(Q).agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
        orphans = (
            c.join(ids, [Q, "filing_id"], "left_anti").groupBy(Q).agg(F.count(F.lit(1)).cast("bigint").alias("_o"))
        )
        frames.append(
            totals.join(orphans, Q, "left").select(
                Q, F.lit(name).alias("table_name"), "child_rows",
                F.coalesce(F.col("_o"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            ).withColumn("passed", F.col("orphan_rows") == 0)
        )
    return _union(frames)


def quarter_integrity(filings: DataFrame, facts: DataFrame, presentation: DataFrame) -> DataFrame:
    """SKIPPED, PASS or FAIL per quarter from filing-id uniqueness and orphaned child rows."""
    present = _union(
        [
            filings.select(Q).distinct().withColumn("t", F.lit("sub")),
            facts.select(Q).distinct().withColumn("t", F.lit("num")),
            presentation.select(Q).distinct().withColumn("t", F.lit("pre")),
        ]
    )
    have = present.groupBy(Q).agg(F.collect_set("t").alias("_have"))
    missing = F.array_sort(F.array_except(F.array(F.lit("num"), F.lit("pre"), F.lit("sub")), F.col("_have")))
    dups = filing_id_duplicates(filings).select(Q, "duplicate_ids")
    orphans = orphan_child_rows(filings, {"num": facts, "pre": presentation})
    o = orphans.groupBy(Q).agg(
        F.max(F.when(F.col("table_name") == "num", F.col("orphan_rows"))).alias("orphan_num"),
        F.max(F.when(F.col("table_name") == "pre", F.col("orphan_rows"))).alias("orphan_pre"),
    )
    j = have.select(Q, missing.alias("missing_tables")).join(dups, Q, "left").join(o, Q, "left")
    skipped = F.size("missing_tables") > 0
    ok = (F.col("duplicate_ids") == 0) & (F.col("orphan_num") == 0) & (F.col("orphan_pre") == 0)
    status = F.when(skipped, F.lit("SKIPPED")).when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return j.select(
        Q,
        status.alias("status"),
        "missing_tables",
        F.when(~skipped, F.col("duplicate_ids")).alias("duplicate_ids"),
        F.when(~skipped, F.col("orphan_num")).alias("orphan_num"),
        F.when(~skipped, F.col("orphan_pre")).alias("orphan_pre"),
    )
