"""Data-quality reports on the raw sources and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import is_unreadable_day_first
from supplymart.functions.labels import fold_label, fold_text
from supplymart.operators.checks import null_counts
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.sources.tables import read_source

# (staging table, key column, dimension, dimension key) checked for orphans.
ORPHAN_KEYS = (
    ("stg_commandes", "id_produit", "dim_produit", "id_produit"),
    ("stg_commandes", "id_entrepot", "dim_entrepot", "id_entrepot"),
    ("stg_livraison", "id_produit", "dim_produit", "id_produit"),
    ("stg_livraison", "entrepot_source", "dim_entrepot", "id_entrepot"),
    ("stg_mouvements", "id_produit", "dim_produit", "id_produit"),
    ("stg_mouvements", "id_entrepot", "dim_entrepot", "id_entrepot"),
)

# (source table, label column, known labels) checked for variants.
LABEL_COLUMNS = (
    ("livraison", "statut_livraison", schemas.KNOWN_STATUSES),
    ("mouvement", "type_mouvement", schemas.KNOWN_MOVEMENT_TYPES),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Missing cells per column and in total, for each raw source."""
    return _union([null_counts(df, name) for name, df in sources.items()])


def near_key(c) -> F.Column:
    """A key with outer white space removed and upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and keys of each staging key column that match no dimension id, and near misses.

    Each key column is first reduced to its distinct keys with their row
    counts; the six key lists are stacked and meet the stacked dimension ids
    in one join for exact matches and one for trimmed, upper-cased matches.
    """
    per_key = _union([
        tables[t].groupBy(F.col(k).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.lit(d).alias("dimension"), "_k", "_n"
        )
        for t, k, d, _ in ORPHAN_KEYS
    ])
    dims = sorted({(d, dk) for _, _, d, dk in ORPHAN_KEYS})
    ids = _union([
        tables[d].select(F.lit(d).alias("_dim"), F.col(dk).alias("_id")) for d, dk in dims
    ]).distinct()
    exact = ids.select(F.col("_dim").alias("_x_dim"), F.col("_id").alias("_x_id"))
    near = ids.select(F.col("_dim").alias("_n_dim"), F.col("_id").alias("_n_id"))
    flagged = (
        per_key.join(exact, (per_key["dimension"] == exact["_x_dim"]) & (per_key["_k"] == exact["_x_id"]), "left")
        .join(near, (per_key["dimension"] == near["_n_dim"]) & (near_key(per_key["_k"]) == near["_n_id"]), "left")
        .groupBy("table_name", "key_column", "dimension", "_k", "_n")
        .agg(F.max(F.col("_x_id").isNotNull()).alias("_exact"), F.max(F.col("_n_id").isNotNull()).alias("_near"))
    )
    unmatched = ~F.col("_exact")
    counted = flagged.groupBy("table_name", "key_column", "dimension").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).alias("unmatched_keys"),
        F.coalesce(F.sum(F.when(unmatched & F.col("_near"), F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "near_miss_rows"
        ),
    )
    # A staging table with no rows still gets its report rows.
    columns = _union([
        tables[t].sparkSession.range(1).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.lit(d).alias("dimension")
        )
        for t, k, d, _ in ORPHAN_KEYS
    ])
    return columns.join(counted, ["table_name", "key_column", "dimension"], "left").select(
        "table_name",
        "key_column",
        "dimension",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "unmatched_rows", "unmatched_keys",
                                                                   "near_miss_rows")],
    )


def repeated_dimension_keys(dim_produit: DataFrame, dim_entrepot: DataFrame) -> DataFrame:
    """Dimension ids on two or more cleaned rows; they multiply fact rows."""
    parts = [
        dim.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, dim, key in (("dim_produit", dim_produit, "id_produit"), ("dim_entrepot", dim_entrepot, "id_entrepot"))
    ]
    return _union(parts)


def unreadable_date_rows(raw: DataFrame, source_name: str) -> DataFrame:
    """Source rows holding at least one present but unreadable day-first date."""
    cond = F.lit(False)
    for c in schemas.DAY_FIRST_COLUMNS[source_name]:
        cond = cond | is_unreadable_day_first(c)
    return raw.where(cond)


def unreadable_date_report(raw: DataFrame, source_name: str) -> DataFrame:
    """Per day-first column and offending text: source rows holding it."""
    cols = schemas.DAY_FIRST_COLUMNS[source_name]
    cells = raw.select(
        F.explode(
            F.array(*[F.when(is_unreadable_day_first(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in cols])
        ).alias("cell")
    ).where(F.col("cell").isNotNull())
    return cells.groupBy("cell.column_name", "cell.raw_value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(source_name).alias("table_name"), "column_name", "raw_value", "row_count"
    )


def label_variants(raw: DataFrame, table_name: str, column: str, known: tuple[str, ...]) -> DataFrame:
    """Labels outside the known set, with the known label each folds to.

    Labels are counted first; folding (case, accents in any Unicode form,
    outer and repeated white space) runs only on the distinct labels.
    """
    folded_known = F.create_map(*[x for label in known for x in (F.lit(fold_label(label)), F.lit(label))])
    counted = (
        raw.where(F.col(column).isNotNull() & ~F.col(column).isin(*known))
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "label",
        "row_count",
        F.element_at(folded_known, fold_text("label")).alias("folded_match"),
    )


# -- jobs ---------------------------------------------------------------------


def run_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_null_counts({n: read_source(spark, source_dir, n) for n in schemas.SOURCE_SCHEMAS})


def run_orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {schemas.CLEANED_NAMES[s]: cleaned(spark, source_dir, s) for s in schemas.SOURCE_SCHEMAS}
    return orphan_key_report(tables)


def run_repeated_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_dimension_keys(cleaned(spark, source_dir, "produit"), cleaned(spark, source_dir, "entrepot"))


def run_unparseable_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores offending source rows in quarantine tables; reports counts per offending text."""
    from supplymart.plans.context import new_job_space

    space = new_job_space(spark, "unparseable_dates")
    reports = []
    for source in schemas.DAY_FIRST_COLUMNS:
        raw = read_source(spark, source_dir, source)
        space.warehouse.replace_rows(f"quarantine_{source}_dates", unreadable_date_rows(raw, source))
        reports.append(unreadable_date_report(space.warehouse.read(f"quarantine_{source}_dates"), source))
    return _union(reports)


def run_label_variant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union(
        [label_variants(read_source(spark, source_dir, t), t, c, known) for t, c, known in LABEL_COLUMNS]
    )


# -- reference SQL (DuckDB dialect) ------------------------------------------


def _null_sql(table: str, cols: list[str]) -> str:
    per_col = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
        f"FROM {table}"
        for c in cols
    )
    total = " + ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    return f"{per_col} UNION ALL SELECT '{table}', '*', {total} FROM {table}"


NULL_COUNTS_SQL = " UNION ALL ".join(
    _null_sql(t, [f.name for f in s.fields]) for t, s in schemas.SOURCE_SCHEMAS.items()
)


def _orphan_sql(table: str, key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, '{dim}' AS dimension, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       COUNT(DISTINCT k) FILTER (WHERE NOT matched) AS unmatched_keys,
       COUNT(*) FILTER (WHERE NOT matched AND near) AS near_miss_rows
FROM (SELECT s.{key} AS k,
             s.{key} IN (SELECT {dim_key} FROM {dim}) AS matched,
             upper(regexp_replace(s.{key}, '^\\s+|\\s+$', '', 'g')) IN (SELECT {dim_key} FROM {dim}) AS near
      FROM {table} s)"""


ORPHAN_KEY_REPORT_SQL = f"WITH {CLEANED_TABLES_SQL} " + " UNION ALL ".join(_orphan_sql(*k) for k in ORPHAN_KEYS)

REPEATED_DIMENSION_KEYS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT 'dim_produit' AS table_name, id_produit AS key_value, COUNT(*) AS row_count
FROM dim_produit GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'dim_entrepot', id_entrepot, COUNT(*) FROM dim_entrepot GROUP BY 2 HAVING COUNT(*) >= 2"""


def _bad_date_sql(table: str, col: str) -> str:
    ok = f"regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({col}, '%d/%m/%Y') IS NOT NULL"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value, COUNT(*) AS row_count "
        f"FROM {table} WHERE {col} IS NOT NULL AND NOT ({ok}) GROUP BY {col}"
    )


UNPARSEABLE_DATE_QUARANTINE_SQL = " UNION ALL ".join(
    _bad_date_sql(t, c) for t, cols in schemas.DAY_FIRST_COLUMNS.items() for c in cols
)
