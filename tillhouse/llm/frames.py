"""DataFrame utilities shared by the corpus operators.

An operator works on narrow rows keyed by ``DOC_KEY`` and joins its results back to the documents once.
The join key is the id plus a content hash, so null and duplicate ids cannot conflate two texts. During that
join the caller's columns are nested in one struct, ``row``, to avoid name collisions with working columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillhouse.functions.text import column
from tillhouse.operators.lookup import join_lookup
from tillhouse.session import session_setting
from tillhouse.storage import (
    escape_glob,
    scratch_folder,
    temporary_folder,
    write_and_read,
)

DOC_KEY = ["doc_id", "doc_digest"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Intermediate tables in a shared directory. They truncate lineage and survive executor loss."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/{table_id}" for table_id in count())

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. Upstream shuffle files are cleaned up as soon as the write completes."""
        with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            return write_and_read(df, next(self._paths))

    def counted(
        self, df: DataFrame, weight_column: str | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``table``, but also return the row count or the sum of ``weight_column``, observed during the write."""
        observation = Observation()
        total = F.sum(weight_column) if weight_column else F.count("*")
        return (
            self.table(df.observe(observation, total.alias("total"))),
            observation.get["total"] or 0,
        )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """A ``Workspace`` under ``spark.checkpoint.dir`` whose tables go when the block ends."""
    with temporary_folder(spark, label) as directory:
        yield Workspace(directory)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Like ``Workspace.table``, but keep the table for the application's lifetime, to back a returned DataFrame."""
    return Workspace(scratch_folder(df.sparkSession, label)).table(df)


def materialise_union(
    spark: SparkSession, parts: Iterable[DataFrame], label: str
) -> DataFrame:
    """Like ``materialise``, for the union of one or more ``parts`` with the same schema, computed sequentially."""
    directory = scratch_folder(spark, label)
    (schema,) = {part.schema for part in map(Workspace(directory).table, parts)}
    return spark.read.schema(schema).parquet(
        escape_glob(directory), recursiveFileLookup=True
    )


def as_column(value: Column | str) -> Column:
    return column(value) if isinstance(value, str) else value


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text), lit("")).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced repeatedly or in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def deterministic_uniform(*identity: Column | str) -> Column:
    """Hash ``identity`` to a uniform value in [0, 1), so that retries produce the same result."""
    return shiftrightunsigned(xxhash64(*map(as_column, identity)), 11) / float(1 << 53)


def min_by_doc_key(*fields: str) -> Column:
    """Aggregate to the minimum struct of ``DOC_KEY`` and ``fields``, ordering null ids last."""
    return F.min(
        struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY, *fields)
    ).dropFields("unnamed")


def doc_key(id_column: str, *content: Column | str) -> list[Column]:
    return [
        column(id_column).cast("long").alias("doc_id"),
        xxhash64(*map(as_column, content)).alias("doc_digest"),
    ]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        *doc_key(id_column, text_column), column(text_column).alias("text")
    )


def wrap_rows(docs: DataFrame, *working_columns: Column) -> DataFrame:
    return docs.select(struct("*").alias("row"), *working_columns)


def unwrap_rows(
    df: DataFrame, outputs: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Restore the caller's columns. Each entry in ``outputs`` replaces the column of the same name or is appended.

    Fields are selected individually so that columns unused downstream are pruned rather than shuffled.
    """
    outputs, original_names = outputs or {}, df.schema["row"].dataType.names
    names = [*original_names, *outputs]
    # Compute outputs before flattening, or a name inside a lambda could resolve to one of the caller's columns.
    computed = df.select("row", struct(*map(as_column, outputs.values())).alias("new"))
    flattened = computed.select("row.*", "new.*").toDF(*map(str, range(len(names))))
    output_indices = {
        name.lower(): idx for idx, name in enumerate(outputs, len(original_names))
    }
    indices = [
        output_indices.pop(name.lower(), idx) for idx, name in enumerate(original_names)
    ]
    return flattened.select(
        *(
            col(str(idx)).alias(names[idx])
            for idx in [*indices, *output_indices.values()]
        )
    )


def join_on_doc_key(
    keyed_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Null-safe join on ``DOC_KEY``. ``lookup_df`` must have at most one row per key."""
    return join_lookup(keyed_df, lookup_df, DOC_KEY, how, nulls_match=True)
