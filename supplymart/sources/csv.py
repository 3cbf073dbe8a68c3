"""Delimited text sources: one reader per dialect, declared or inferred schemas.

Fields are read as text first, so that a row with more fields than the header
can be detected (Spark would otherwise cut it silently) and so that empty
fields and null tokens become NULL before the declared types are applied.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart import schemas

CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class CsvDialect:
    """How one source file is written.

    Large files are read by many tasks at once, unless ``multi_line`` says
    that quoted fields may hold line breaks: such a file is one task.
    """

    sep: str = ","
    encoding: str = "UTF-8"
    quote: str = '"'
    escape: str = '"'
    multi_line: bool = False
    null_tokens: tuple[str, ...] = ()
    date_format: str = "yyyy-MM-dd"


@dataclass(frozen=True)
class SourceSpec:
    """A source file name, its dialect and its declared schema."""

    name: str
    file_name: str
    schema: T.StructType
    dialect: CsvDialect = field(default_factory=CsvDialect)


COMMA = CsvDialect(sep=",")
SEMICOLON = CsvDialect(sep=";")
FREE_TEXT = CsvDialect(sep=",", multi_line=True)

# The five sources of a load folder: comma files with ISO dates, semicolon
# files whose day-first dates stay text until cleaning.  Names of products and
# warehouses are free text and may hold line breaks; both files are small.
DEFAULT_SOURCES: tuple[SourceSpec, ...] = (
    SourceSpec("produit", "produit.csv", schemas.PRODUIT, FREE_TEXT),
    SourceSpec("entrepot", "entrepots.csv", schemas.ENTREPOT, FREE_TEXT),
    SourceSpec("commande", "commandes.csv", schemas.COMMANDE, COMMA),
    SourceSpec("livraison", "livrasion.csv", schemas.LIVRAISON, SEMICOLON),
    SourceSpec("mouvement", "mouvements.csv", schemas.MOUVEMENT, SEMICOLON),
)


def _text_reader(spark: SparkSession, dialect: CsvDialect):
    return (
        spark.read.option("header", True)
        .option("sep", dialect.sep)
        .option("encoding", dialect.encoding)
        .option("quote", dialect.quote)
        .option("escape", dialect.escape)
        .option("multiLine", dialect.multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("enforceSchema", True)
    )


def _typed(col: str, data_type: T.DataType, dialect: CsvDialect):
    c = F.col(col)
    if dialect.null_tokens:
        c = F.when(c.isin(*dialect.null_tokens), F.lit(None)).otherwise(c)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DateType):
        return F.to_date(c, dialect.date_format)
    if isinstance(data_type, T.BooleanType):
        return F.lower(c).cast("boolean")
    return c.cast(data_type)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, dialect: CsvDialect = COMMA) -> DataFrame:
    """Reads a delimited file or folder with a header under a declared schema.

    Empty fields give NULL, text is kept byte for byte and a short row gives
    NULLs.  A row with more fields than the header fails whatever job reads
    it.  That test is part of the one pass over the file, so every row is
    parsed in full even where few columns are asked for.
    """
    n_fields = len(schema.fields)
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    raw = _text_reader(spark, dialect).option("columnPruning", False).schema(text_schema).csv(path)
    # A short row also sets the corrupt column; only long rows are errors.
    too_long = F.col(CORRUPT).isNotNull() & (_field_count(F.col(CORRUPT), dialect) > n_fields)
    # Naming the row by its first field also keeps a field in every plan: Spark refuses to read the corrupt column alone.
    first = F.coalesce(schema.fields[0].name, F.lit(""))
    message = F.concat(F.lit(f"{path}: row with more than {n_fields} fields, at "), first, F.lit(": "), F.substring(CORRUPT, 1, 200))
    checked = raw.where(F.when(too_long, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(*[_typed(f.name, f.dataType, dialect).alias(f.name) for f in schema.fields])


def _field_count(line, dialect: CsvDialect):
    """Fields of one raw line, counting separators outside quotes."""
    q = dialect.quote
    unquoted = F.regexp_replace(line, f"{_re(q)}[^{_re(q)}]*{_re(q)}", "")
    return F.size(F.split(unquoted, _re(dialect.sep), -1))


def _re(ch: str) -> str:
    return "\\" + ch if ch in r".^$*+?()[]{}|\/" else ch


def load_sources(
    spark: SparkSession, folder: str, specs: tuple[SourceSpec, ...] = DEFAULT_SOURCES
) -> dict[str, DataFrame]:
    """The sources of one load folder by name, each read in its own dialect."""
    base = folder.rstrip("/")
    return {s.name: read_delimited(spark, f"{base}/{s.file_name}", s.schema, s.dialect) for s in specs}


def source_row_counts(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source: rows read and declared columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
FRACTION = r"^[+-]?([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_schema(spark: SparkSession, path: str, dialect: CsvDialect = COMMA) -> T.StructType:
    """Column types of an unknown file, taken from all of its values in one pass.

    A column gets the first type that fits every value: ``bigint`` for whole
    numbers, ``double`` once some have a fraction, ``boolean`` for true and
    false, ``date`` for days as the dialect writes them.  Anything else is a
    string, and so is a column without values; empty fields decide nothing.
    """
    text = _text_reader(spark, dialect).csv(path)
    places = text.toDF(*(f"c{i}" for i in range(len(text.columns))))
    whole = lambda c: c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()
    fits = {
        T.LongType(): whole,
        T.DoubleType(): lambda c: whole(c) | c.rlike(FRACTION),
        T.BooleanType(): lambda c: F.lower(c).isin("true", "false"),
        T.DateType(): lambda c: F.try_to_date(c, dialect.date_format).isNotNull(),
    }
    value = lambda name: F.when(~F.col(name).isin("", *dialect.null_tokens), F.col(name))
    tests = [F.bool_and(F.when(value(c).isNotNull(), fit(F.col(c)))) for c in places.columns for fit in fits.values()]
    answers = iter(places.agg(*(test.alias(f"t{i}") for i, test in enumerate(tests))).first())
    chosen = [next((kind for kind, fit in [(k, next(answers)) for k in fits] if fit), T.StringType()) for _ in places.columns]
    return T.StructType([T.StructField(name, kind) for name, kind in zip(text.columns, chosen)])


def inferred_types(spark: SparkSession, named_paths: dict[str, str], dialect: CsvDialect = COMMA) -> DataFrame:
    """One row per source column: the type inferred from the data."""
    rows = []
    for source, path in named_paths.items():
        for f in infer_schema(spark, path, dialect).fields:
            rows.append((source, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "source_name string, column_name string, inferred_type string")

