"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    regexp_replace,
    struct,
    transform,
    trim,
)

from watchfloor.session import SHUFFLE_PARTITIONS_KEY, sql_settings
from watchfloor.sources.workspace import create_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE_PATTERN = r"(?:[\x09-\x0D]|\x20[\x20\x09-\x0D])[\x20\x09-\x0D]*"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def save_step(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to shared storage as Parquet and reading it back.

    The files survive executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "corpus")
    with sql_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates for each non-null ``key``, like a window but without moving a group into one partition.

    Groups are aggregated map-side and joined back using a salt derived from ``salt_by``. A group's aggregates
    are replicated only to the salts it uses, so handling skewed keys adds no cost for small groups.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(salt_by), lit(4 * shuffle_partitions(rows)))
    )
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    agg_df = salted_df.groupBy(key).agg(*agg_exprs, collect_set("_salt").alias("_salt"))
    return salted_df.join(
        agg_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def pack_row(docs: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    columns = [_quoted_col(name) for name in _columns_except(docs, without)]
    return struct(columns or [lit(True).alias("present")]).alias("row")


def unpack_row(
    docs: DataFrame, without: Sequence[str] = (), beside: Sequence[str] = ()
) -> list[Column]:
    """Unpack the columns of ``docs`` from ``row`` in order. Those in ``beside`` are read as top-level columns."""
    return [
        _quoted_col(name) if name in beside else col("row")[name].alias(name)
        for name in _columns_except(docs, without)
    ]


def with_struct_fields(
    docs: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add fields of an expensive struct expression as columns, evaluating it only once per row."""
    names = list(names)
    result_df = docs.select(pack_row(docs), explode(array(struct_col)).alias("result"))
    return result_df.select(
        *unpack_row(docs, without=names),
        *(col("result")[name].alias(name) for name in names),
    )


def _columns_except(docs: DataFrame, without: Sequence[str]) -> list[str]:
    return [name for name in docs.columns if name.lower() not in without]


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
